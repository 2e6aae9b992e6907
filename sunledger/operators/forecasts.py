"""Queries over the forecast archive, where multiple snapshots can cover the same hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger import settings
from sunledger.functions.clock import combine_date_and_hour, start_of_day
from sunledger.operators.history import HOUR_KEY
from sunledger.operators.newest import latest_per_key
from sunledger.operators.ordered import OrderedGroups, max_aggregate, sum_aggregate
from sunledger.schema import LIST_ELEMENTS
from sunledger.sources.workspace import materialize

# Deduplication key: rows that match on these columns are duplicates.
ROW_KEY = ["snapshot_id", "pos"]
SNAPSHOT_KEY = ["location", "issued_at", "snapshot_id"]
ISSUE_ORDER = ["issued_at", "snapshot_id", "pos"]
# SQL sort expressions that prioritize observations over forecasts, then newer rows over older.
OBSERVED_FIRST_ORDER = ["source <=> 'obs'", *ISSUE_ORDER]


def forecast_hour() -> Column:
    return combine_date_and_hour(F.col("date"), F.col("time"))


def lead_days() -> Column:
    return F.datediff("date", F.to_date("issued_at"))


def stringify_list_columns(hours: DataFrame) -> DataFrame:
    """Convert array columns to comma-separated strings for flat reports."""
    return hours.withColumns({name: F.array_join(name, ",") for name in LIST_ELEMENTS})


def select_issued_hours(forecast_hours: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `location`, the forecast hour as `ts`, the `ISSUE_ORDER` columns and `columns`."""
    return forecast_hours.select(
        "location", forecast_hour().alias("ts"), *ISSUE_ORDER, *columns
    )


def get_latest_forecast(forecast_hours: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the most recently issued row for each location and hour."""
    return latest_per_key(
        select_issued_hours(forecast_hours, columns), HOUR_KEY, ISSUE_ORDER
    )


def get_day_ahead_forecast(
    forecast_hours: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per location and hour issued before the start of the forecast date."""
    is_day_ahead = F.col("issued_at") < start_of_day(F.col("date"))
    return get_latest_forecast(forecast_hours.filter(is_day_ahead), columns)


def get_predicted_hours(forecast_hours: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the deduplicated `fcst` rows from all snapshots, with their `lead_days`."""
    predictions = forecast_hours.filter(F.col("source") == "fcst").select(
        *ROW_KEY,
        "location",
        forecast_hour().alias("ts"),
        lead_days().alias("lead_days"),
        *columns
    )
    return predictions.distinct()


def count_snapshot_rows(forecast_hours: DataFrame) -> DataFrame:
    """Count rows per snapshot as `size`, including duplicates. Scans only three columns."""
    return forecast_hours.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("size"))


def get_snapshot_rows(
    forecast_hours: DataFrame, snapshots: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return the deduplicated rows of the given snapshots.

    Filtering to the snapshots first leaves fewer rows to deduplicate. However, if any
    snapshot exceeds the per-task row limit, deduplication runs before the join.
    `sizes` is materialized during snapshot selection and must include the largest snapshot `size`.
    """
    oversized = sizes.filter(
        F.col("size") > settings.get_slice_rows(forecast_hours.sparkSession)
    )

    def filter_snapshots(df: DataFrame) -> DataFrame:
        return df.join(snapshots, SNAPSHOT_KEY, "left_semi").select(*df.columns)

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ROW_KEY, ["issued_at"])

    return (
        deduplicate(filter_snapshots(forecast_hours))
        if oversized.isEmpty()
        else filter_snapshots(deduplicate(forecast_hours))
    )


def get_latest_snapshot_rows(forecast_hours: DataFrame) -> DataFrame:
    """Return the rows of each location's latest snapshot."""
    latest = materialize(
        _latest_snapshot_per_group(count_snapshot_rows(forecast_hours), ["location"])
    )
    return get_snapshot_rows(forecast_hours, latest, sizes=latest)


def get_latest_snapshot_per_day(forecast_hours: DataFrame) -> DataFrame:
    """Return the latest snapshot per location and `issue_day`, with that day's counts."""
    sizes = count_snapshot_rows(forecast_hours).withColumn(
        "issue_day", F.to_date("issued_at")
    )
    return _latest_snapshot_per_group(sizes, ["location", "issue_day"])


def _latest_snapshot_per_group(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's latest snapshot, its `snapshots` and `rows` counts and maximum `size`."""
    return (
        sizes.groupBy(*keys)
        .agg(
            F.max(F.struct("issued_at", "snapshot_id")).alias("last"),
            F.count("*").alias("snapshots"),
            F.sum("size").alias("rows"),
            F.max("size").alias("size"),
        )
        .select(*keys, "last.*", "snapshots", "rows", "size")
    )


def build_version_history(
    forecast_hours: DataFrame, element: str = "solarradiation"
) -> DataFrame:
    """Build an SCD Type 2 history of each hour's forecast value, with validity intervals."""
    issued_hours = select_issued_hours(forecast_hours, [element])
    groups = OrderedGroups.measure(issued_hours, HOUR_KEY, "issued_at")
    issues = latest_per_key(issued_hours, [*HOUR_KEY, "issued_at"], ROW_KEY).drop(
        *ROW_KEY
    )

    previous = F.col("previous")
    is_changed = previous.isNull() | ~previous[element].eqNullSafe(F.col(element))
    flagged = groups.fold_earlier_rows(
        issues, previous=max_aggregate(F.struct("issued_at", element))
    )
    flagged = flagged.withColumn("changes", is_changed.cast("int")).drop("previous")
    numbered = groups.fold_earlier_rows(
        flagged, changes_before=sum_aggregate(F.col("changes"))
    )

    # An issue that changes the value explodes into two rows: one closes the previous
    # version and the other opens the next.
    changes_before = F.col("changes_before")
    versions = F.explode(
        F.sequence(
            F.greatest(changes_before, F.lit(1)), changes_before + F.col("changes")
        )
    )
    is_in_version = F.col("version") == changes_before + F.col("changes")
    return (
        numbered.withColumn("version", versions)
        .groupBy(*HOUR_KEY, F.col("version").cast("int").alias("version"))
        .agg(
            F.max(F.when(is_in_version, F.col(element))).alias(element),
            F.min("issued_at").alias("valid_from"),
            F.max(F.when(~is_in_version, F.col("issued_at"))).alias("valid_to"),
            F.count_if(is_in_version).alias("issues"),
        )
    )
