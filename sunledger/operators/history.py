"""Deduplication, change detection and upserts for the append-only history table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.rows import row_per_name
from sunledger.operators.newest import latest_per_key
from sunledger.operators.ordered import OrderedGroups, max_aggregate
from sunledger.schema import HISTORY_VALUE_COLUMNS, PREDICTORS

HOUR_KEY = ["location", "ts"]


def has_hour_key() -> Column:
    return F.col("name").isNotNull() & F.col("datetime").isNotNull()


def add_hour_key(history_hours: DataFrame) -> DataFrame:
    """Drop rows with a null `name` or `datetime` and rename these to `location` and `ts`."""
    valid_df = history_hours.filter(has_hour_key())
    return valid_df.withColumnsRenamed({"name": "location", "datetime": "ts"})


def current_history(history_hours: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from the most recently loaded row for each `location` and `ts`."""
    return latest_per_key(add_hour_key(history_hours), HOUR_KEY, ["row_id"]).select(
        *HOUR_KEY, *columns
    )


def find_revisions(
    history_hours: DataFrame, elements: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Return values that differ from the previously loaded row for the same location and hour.

    Two such rows in one export are the repeated hour of a DST transition, not a revision.
    """
    history = add_hour_key(history_hours).select(
        *HOUR_KEY, "row_id", "export_id", *elements
    )
    with_previous = OrderedGroups.measure(
        history, HOUR_KEY, "row_id"
    ).fold_earlier_rows(
        history, previous=max_aggregate(F.struct("row_id", "export_id", *elements))
    )
    unpivoted_values = row_per_name(
        "element",
        elements,
        lambda e: {"old_value": F.col(f"previous.{e}"), "new_value": F.col(e)},
    )
    return (
        with_previous.filter(F.col("export_id") != F.col("previous.export_id"))
        .select(
            "row_id",
            F.col("previous.row_id").alias("previous_row_id"),
            *HOUR_KEY,
            unpivoted_values,
        )
        .filter(~F.col("new_value").eqNullSafe(F.col("old_value")))
        .select(
            "row_id", "element", "previous_row_id", *HOUR_KEY, "old_value", "new_value"
        )
    )


def build_initial_merge_target(history_hours: DataFrame) -> DataFrame:
    """Return current history in the `upsert_lines` target schema, before any file is merged."""
    return current_history(history_hours, HISTORY_VALUE_COLUMNS).select(
        *HOUR_KEY,
        F.lit("kept").alias("action"),
        F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("timestamp_ntz").alias("saved_at"),
        *HISTORY_VALUE_COLUMNS,
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate accepted CSV lines by `HOUR_KEY`, keeping the last line of the latest file."""
    hourly = lines.withColumnRenamed("datetime", "ts").drop("name", "file_name")
    return latest_per_key(hourly, HOUR_KEY, ["saved_at", "file_id", "pos"]).drop("pos")


def upsert_lines(target: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert `lines`, unique on `HOUR_KEY`, into `target`. Nulls do not overwrite existing values.

    The upsert is idempotent: a line from an older file than the target row's is
    ignored, and a row added by a file keeps its `inserted` action.
    """
    values = F.struct("*").dropFields(*HOUR_KEY)
    target = target.select(*HOUR_KEY, values.alias("old"))
    joined = target.join(
        lines.select(*HOUR_KEY, values.alias("line")), HOUR_KEY, "full"
    )
    existing, incoming = F.col("old"), F.col("line")
    is_stale = F.struct("line.saved_at", "line.file_id") < F.struct(
        "old.saved_at", "old.file_id"
    )
    action = (
        F.when(existing.isNull(), "inserted")
        .when(incoming.isNotNull() & (existing["action"] == "kept"), "updated")
        .otherwise(existing["action"])
    )
    return joined.withColumn("line", F.when(~is_stale, incoming)).select(
        *HOUR_KEY,
        action.alias("action"),
        *[
            F.coalesce(f"line.{name}", f"old.{name}").alias(name)
            for name in ("file_id", "saved_at", *HISTORY_VALUE_COLUMNS)
        ],
    )
