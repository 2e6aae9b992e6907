"""Parse and serialize forecasts stored as JSON arrays of flat hourly objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import parse_date
from sunledger.functions.json_text import (
    to_json_array,
    to_json_number,
    to_json_object,
    parse_json_document,
    to_json_string,
)
from sunledger.functions.rows import evaluated_once
from sunledger.schema import (
    FORECAST_COLUMNS,
    LIST_ELEMENTS,
    to_ddl,
    is_measure,
    json_fields,
)
from sunledger.sources.parts import FILE_METADATA_COLUMNS, files_to_parts


def records_of(content: Column | str, record_type: str) -> Column:
    """Parse file content into records; null unless it is a single JSON array of objects."""
    parsed = F.array(parse_json_document(content, f"array<{record_type}>"))
    return F.get(F.filter(parsed, lambda records: F.forall(records, F.isnotnull)), 0)


def is_readable(content: Column | str) -> Column:
    """Check whether a file is a JSON array of objects. Values are skipped, not converted."""
    return records_of(content, "struct<date string>").isNotNull()


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse files or parts in a single pass, producing one row per `record`.

    An unreadable file or part produces one row with the failure `reason` and raw `content`.
    """
    records = records_of("content", f"struct<{to_ddl(json_fields(FORECAST_COLUMNS))}>")
    is_unreadable = F.col("records").isNull()
    is_json = parse_json_document("content", "string").isNotNull()
    reason = F.when(is_json, "not_an_array_of_objects").otherwise("invalid_json")
    parsed_df = (
        files_to_parts(files_df)
        .withColumn("records", evaluated_once(records))
        .select(
            *FILE_METADATA_COLUMNS,
            "first_pos",
            "whole",
            F.when(is_unreadable, F.col("content")).alias("content"),
            F.when(is_unreadable, reason).alias("reason"),
            "records",
        )
    )
    # Explode in a separate select, or Spark would copy a part's full text for each of its records.
    exploded_df = parsed_df.select(
        "*", F.posexplode_outer("records").alias("pos", "record")
    )
    return exploded_df.drop("records").withColumn(
        "pos", F.col("first_pos") + F.col("pos")
    )


def extract_typed_records(
    parsed_df: DataFrame, unreadable_df: DataFrame | None = None
) -> DataFrame:
    """Flatten the records from `parse_files`, each with its index in its file as `pos`.

    A file with any unreadable part is dropped entirely. If the result of `get_unreadable_files`
    is already materialized, pass it as `unreadable_df` so that Spark knows how small it is.
    """
    corrupt_ids_df = (
        (unreadable_df or get_unreadable_files(parsed_df))
        .filter("NOT whole")
        .select("file_id")
    )
    records_df = parsed_df.filter(F.col("pos").isNotNull()).join(
        corrupt_ids_df, "file_id", "left_anti"
    )
    flattened_df = records_df.select("file_id", "pos", "location", "record.*")
    return flattened_df.withColumn("date", parse_date(F.col("date")))


def get_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files, or parts of large files, that `parse_files` rejected, with the reason."""
    return parsed_df.filter(F.col("reason").isNotNull()).drop("pos", "record")


def read_forecast_json(files_df: DataFrame) -> DataFrame:
    """Return one typed row per JSON object in each readable file."""
    return extract_typed_records(parse_files(files_df))


def render_snapshots(hours_df: DataFrame, indent: int | None = 4) -> DataFrame:
    """Serialize each snapshot to one file row: a JSON array of its hours in order, with all keys.

    A snapshot is one fetch of at most 15 days, which bounds the size of the collected array.
    """
    record = to_json_object(
        {name: _value_to_json(name, indent) for name in FORECAST_COLUMNS}, indent, 1
    )
    sorted_records = F.sort_array(
        F.collect_list(F.struct("pos", record.alias("json")))
    )["json"]
    snapshots_df = hours_df.groupBy("snapshot_id", "location", "issued_at").agg(
        sorted_records.alias("records")
    )
    return snapshots_df.select(
        F.col("snapshot_id").alias("file_id"),
        "location",
        F.col("issued_at").alias("saved_at"),
        F.format_string("forecast_%d.json", "snapshot_id").alias("file_name"),
        to_json_array(F.col("records"), indent, 0).alias("content"),
    )


def _value_to_json(name: str, indent: int | None) -> Column:
    if name in LIST_ELEMENTS:
        return to_json_array(F.transform(name, to_json_string), indent, 2)
    value = F.col(name)
    return (
        to_json_number(value)
        if is_measure(name)
        else to_json_string(value.cast("string"))
    )
