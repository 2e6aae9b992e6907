"""Compare history and forecasts side by side for manual checks of formats and units.

Rows are aligned by position rather than timestamp, because history ends where forecasts begin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.csv_text import parse_numeric_field, parse_string_field
from sunledger.functions.json_text import json_type
from sunledger.functions.lists import union_of
from sunledger.operators.forecasts import forecast_hour, get_latest_snapshot_rows
from sunledger.operators.history import current_history
from sunledger.operators.newest import latest_per_key, top_n_per_key
from sunledger.operators.profile import NUM_KEY_COLUMNS
from sunledger.operators.skew import salted_join
from sunledger.sources.forecast_json import is_readable, records_of
from sunledger.sources.parts import files_to_parts, take_first_items
from sunledger.sources.workspace import materialize

PREVIEW_ROWS = 24


def get_first_hours(
    hours: DataFrame, order_col: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `rows` rows per location, regardless of time span, with a 0-based `item`."""
    ranked = top_n_per_key(hours, ["location"], [order_col], rows)
    return ranked.withColumn("item", F.col("rank") - 1).drop("rank")


def align_by_position(
    history_hours: DataFrame,
    forecast_hours: DataFrame,
    columns: Sequence[str] = ("temp", "solarradiation"),
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Join the first rows of each location's history and latest snapshot by position."""
    preview_cols = ["ts", *columns]

    def build_preview(hours: DataFrame, order_col: str, prefix: str) -> DataFrame:
        prefixed_cols = [
            F.col(column).alias(f"{prefix}_{column}") for column in preview_cols
        ]
        return get_first_hours(hours, order_col, rows).select(
            "location", "item", *prefixed_cols
        )

    history = build_preview(current_history(history_hours, columns), "ts", "history")
    snapshots = get_latest_snapshot_rows(forecast_hours).withColumn(
        "ts", forecast_hour()
    )
    joined = history.join(
        build_preview(snapshots, "pos", "forecast"), ["location", "item"], "full"
    )
    output_cols = [
        f"{side}_{column}"
        for column in preview_cols
        for side in ("history", "forecast")
    ]
    return joined.select("location", "item", *output_cols)


def compare_columns(
    outlines: DataFrame, forecast_files: DataFrame, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Compare each history file with the latest readable forecast file for its location.

    A value column absent from all forecast records yields one `missing` row at `pos` -1.
    A `shared` column yields the first `rows` values of both files, with the shorter side
    padded with nulls. `outlines` is the materialized `outline_files` output for history,
    limited to the same number of records, so files are truncated before the join.
    """
    history = outlines.select(
        "file_id", "location", "header", F.col("records").alias("history")
    )
    previews = materialize(_build_forecast_previews(forecast_files, rows))
    joined = salted_join(history, previews, ["location"], spread_by=["file_id"])

    column_name = F.col("column_name")
    index = F.col("index")
    is_shared = F.array_contains("forecast_keys", column_name)
    pairs = F.arrays_zip(
        F.transform("history", lambda cells: cells[index]).alias("cell"),
        F.transform("forecast", lambda record: record[column_name]).alias("value"),
    )
    exploded_pairs = F.posexplode_outer(F.when(is_shared, pairs)).alias("pos", "pair")
    values = (
        joined.select("*", F.posexplode_outer("header").alias("index", "column_name"))
        .filter(index >= NUM_KEY_COLUMNS)
        .select("file_id", column_name, "location", exploded_pairs)
    )
    cell = F.col("pair.cell")
    return values.select(
        "file_id",
        column_name,
        F.coalesce("pos", F.lit(-1)).alias("pos"),
        "location",
        F.when(F.col("pos").isNull(), "missing").otherwise("shared").alias("status"),
        parse_numeric_field(cell).alias("history_num"),
        F.col("pair.value.number").alias("forecast_num"),
        F.when(parse_numeric_field(cell).isNull(), parse_string_field(cell)).alias(
            "history_text"
        ),
        F.col("pair.value.text").alias("forecast_text"),
    )


def _build_forecast_previews(files: DataFrame, rows: int) -> DataFrame:
    """Return all keys and the first `rows` records of each location's latest readable file."""
    parts = files_to_parts(files)
    order_cols = ["saved_at", "file_id"]
    readable = parts.filter(F.col("whole") & is_readable("content"))
    unsplit = _parse_previews(
        latest_per_key(readable, ["location"], order_cols), rows
    ).drop("first_pos")

    part_previews = _parse_previews(parts.filter("NOT whole"), rows)
    all_parts_valid = F.bool_and(F.isnotnull("forecast")).alias("sound")
    merged = (
        part_previews.groupBy("location", *order_cols)
        .agg(all_parts_valid, union_of("forecast_keys").alias("forecast_keys"))
        .filter("sound")
        .join(take_first_items(part_previews, "forecast", rows), "file_id", "left")
    )
    return latest_per_key(
        unsplit.unionByName(merged.drop("sound")), ["location"], order_cols
    ).drop(*order_cols)


def _parse_previews(parts: DataFrame, rows: int) -> DataFrame:
    parsed = parts.withColumn("records", records_of("content", "map<string, variant>"))
    keys = F.array_distinct(F.flatten(F.transform("records", F.map_keys)))
    preview = F.transform(
        F.slice("records", 1, rows),
        lambda record: F.transform_values(
            record, lambda _, value: _number_or_text(value)
        ),
    )
    metadata_cols = ["location", "saved_at", "file_id", "first_pos"]
    return parsed.select(
        *metadata_cols, keys.alias("forecast_keys"), preview.alias("forecast")
    )


def _number_or_text(value: Column) -> Column:
    value_type = json_type(value)
    text = F.when(
        value_type == "array", F.array_join(value.cast("array<string>"), ",")
    ).when(value_type != "number", value.cast("string"))
    return F.struct(
        F.when(value_type == "number", value.cast("double")).alias("number"),
        text.alias("text"),
    )
