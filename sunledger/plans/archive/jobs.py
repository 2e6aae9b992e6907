"""Jobs that maintain and summarise the forecast archive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.clock import is_before_day
from sunledger.operators import forecasts, sketches
from sunledger.operators.history import HOUR_KEY
from sunledger.schema import PREDICTORS
from sunledger.sources.tables import Tables
from sunledger.sources.versioned import VersionedTable
from sunledger.sources.workspace import materialize, resolve_output_folder, write_table
from sunledger.streaming.forecasts import CurrentForecast


def upsert_current_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert one current row per location and hour, with observations replacing forecasts.

    Snapshots are applied in arrival order, in `batches` steps, to the versioned
    table `current_forecast`. Applying a snapshot is idempotent.
    """
    archive = Tables(spark, data_dir)["forecast_hours"]
    sink = CurrentForecast(spark, resolve_output_folder(spark, output))
    batch_col = sketches.quantile_bucket(archive, "snapshot_id", batches)
    for batch_id in range(batches):
        sink(archive.filter(batch_col == batch_id), batch_id)
    return sink.hours.read().select(
        *HOUR_KEY, "snapshot_id", "issued_at", "source", *PREDICTORS
    )


def compact_forecast_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    issue_day: date | None = None,
) -> DataFrame:
    """Compact the archive to the latest snapshot per location and day, and report dropped counts.

    Writes the versioned table `compacted`. If `issue_day` is given, only that day is
    read, replaced and reported.
    """
    archive = Tables(spark, data_dir)["forecast_hours"]
    compacted = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/compacted",
        "issued_at",
        grain="day",
    )
    partitions = [issue_day.isoformat()] if issue_day else None
    if issue_day:
        next_day = issue_day + timedelta(days=1)
        archive = archive.filter(
            ~is_before_day(issue_day, "issued_at")
            & is_before_day(next_day, "issued_at")
        )

    latest_snapshots = materialize(forecasts.get_latest_snapshot_per_day(archive))
    snapshot_rows = forecasts.get_snapshot_rows(
        archive, latest_snapshots, sizes=latest_snapshots
    )
    compacted.replace(partitions or compacted.periods, snapshot_rows)
    retained_counts = (
        compacted.read(partitions)
        .groupBy(*forecasts.SNAPSHOT_KEY)
        .agg(F.count("*").alias("rows_kept"))
    )
    return latest_snapshots.join(retained_counts, forecasts.SNAPSHOT_KEY).select(
        "location",
        "issue_day",
        "snapshot_id",
        "rows_kept",
        (F.col("snapshots") - 1).alias("snapshots_dropped"),
        (F.col("rows") - F.col("rows_kept")).alias("rows_dropped"),
    )


def forecast_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the version history of each hour's radiation forecast. Writes `versions`."""
    versions = forecasts.build_version_history(
        Tables(spark, data_dir)["forecast_hours"]
    )
    return write_table(
        versions, f"{resolve_output_folder(spark, output)}/versions.parquet"
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of each predictor across the whole archive."""
    return sketches.estimate_monthly_quantiles(
        Tables(spark, data_dir)["forecast_hours"]
    )


def approx_archive_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the archive's distinct locations and location-hours, per month and overall.

    Writes mergeable sketches per issue day to `daily_coverage`, then merges them for the result.
    """
    daily_sketches = sketches.build_daily_coverage(
        Tables(spark, data_dir)["forecast_hours"]
    )
    stored_sketches = write_table(
        daily_sketches, f"{resolve_output_folder(spark, output)}/daily_coverage.parquet"
    )
    return sketches.merge_daily_coverage(stored_sketches)
