"""Jobs that find differences between history (training data) and forecasts (inference data)."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import alignment, compare, profile, warping
from sunledger.operators.distributions import compute_distribution_shift
from sunledger.operators.forecasts import SNAPSHOT_KEY, get_latest_forecast
from sunledger.operators.history import current_history
from sunledger.schema import HISTORY_VALUE_COLUMNS
from sunledger.sources.footers import read_footer_counts
from sunledger.sources.history_csv import SHAPE, outline_files
from sunledger.sources.tables import Tables
from sunledger.sources.workspace import (
    materialize,
    materialized,
    resolve_output_folder,
    write_table,
)

_INGESTION_METADATA_COLUMNS = {
    "history_hours": ("row_id", "export_id", "loaded_at"),
    "forecast_hours": (*SNAPSHOT_KEY, "pos"),
}


def compare_history_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    history_folder: str | None = None,
    forecast_folder: str | None = None,
    rows: int = compare.PREVIEW_ROWS,
) -> DataFrame:
    """List history columns missing from forecasts, and preview the shared columns side by side.

    Reads files from `history_folder` and `forecast_folder` if set, else from `history_files`
    and `forecast_files`. Writes each history file's size and headers to `shapes`.
    """
    tables = Tables(spark, data_dir)
    history = materialize(
        outline_files(tables.files("history_files", history_folder), rows)
    )
    forecasts = tables.files("forecast_files", forecast_folder)
    write_table(
        history.select(*SHAPE), f"{resolve_output_folder(spark, output)}/shapes.parquet"
    )
    return compare.compare_columns(history, forecasts, rows)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the weather columns of both hourly tables: position, data type and non-null count.

    Counts come from Parquet footers where reliable, so usually only array columns are scanned.
    """
    tables = Tables(spark, data_dir)

    def profile_table(name: str) -> DataFrame:
        df = tables.as_stored(name)
        footer_counts = read_footer_counts(df, tables.path(name))
        profile_df = profile.profile_columns(
            df.drop(*_INGESTION_METADATA_COLUMNS[name]), known=footer_counts
        )
        return profile_df.selectExpr(f"'{name}' AS table_name", "*")

    return profile_table("history_hours").union(profile_table("forecast_hours"))


def missing_and_shared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per location, which history columns are also available in forecasts."""
    tables = Tables(spark, data_dir)
    history, _ = _get_weather_columns(tables)
    return profile.match_columns(history, tables.as_stored("forecast_hours"))


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the history columns that are missing from forecasts, across all locations."""
    return profile.find_missing_columns(*_get_weather_columns(Tables(spark, data_dir)))


def shared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns shared by history and forecasts, showing any type mismatches."""
    return profile.find_shared_columns(*_get_weather_columns(Tables(spark, data_dir)))


def value_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all history rows without the location and timestamp columns."""
    history, _ = _get_weather_columns(Tables(spark, data_dir))
    return profile.select_value_columns(history)


def head_hours(
    spark: SparkSession, data_dir: str, rows: int = compare.PREVIEW_ROWS
) -> DataFrame:
    """Preview the first hours of each location's history, with all value columns."""
    history = current_history(
        Tables(spark, data_dir)["history_hours"], HISTORY_VALUE_COLUMNS
    )
    return compare.get_first_hours(history, "ts", rows).select(
        "location", "item", "ts", *HISTORY_VALUE_COLUMNS
    )


def align_by_position(
    spark: SparkSession, data_dir: str, rows: int = compare.PREVIEW_ROWS
) -> DataFrame:
    """Align each location's first history and forecast rows by position, to check their units."""
    tables = Tables(spark, data_dir)
    return compare.align_by_position(
        tables["history_hours"], tables["forecast_hours"], rows=rows
    )


def repair_clock_and_units(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_shift: int = alignment.MAX_SHIFT,
) -> DataFrame:
    """Detect and correct clock offsets and temperature unit mismatches in history versus forecasts.

    Writes the detected `offsets` and the corrected `history` for all locations.
    """
    tables = Tables(spark, data_dir)
    history = current_history(
        tables["history_hours"], ["row_id", *HISTORY_VALUE_COLUMNS]
    )
    output_dir = resolve_output_folder(spark, output)
    return repair_history(history, tables["forecast_hours"], output_dir, max_shift)


def repair_history(
    history: DataFrame,
    forecast_hours: DataFrame,
    output_dir: str,
    max_shift: int = alignment.MAX_SHIFT,
) -> DataFrame:
    """Apply the `repair_clock_and_units` corrections to any history unique on `location` and `ts`."""
    forecast = get_latest_forecast(forecast_hours, alignment.COMPARED_COLUMNS)
    with materialized(history) as history_hours:
        offsets = alignment.find_offsets(history_hours, forecast, max_shift)
        offsets = write_table(offsets, f"{output_dir}/offsets.parquet")
        write_table(
            alignment.apply_offsets(history_hours, offsets),
            f"{output_dir}/history.parquet",
        )
    return offsets


def track_clock_shifts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_shift: int = alignment.MAX_SHIFT,
    change_cost: float = warping.CHANGE_COST,
) -> DataFrame:
    """Detect the date ranges in which a location's clock was offset, and correct only those.

    A single offset per location cannot represent a clock error that starts or ends mid-series.
    Writes all segments, even unshifted ones, to `spells`, and every location's corrected `history`.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    history = current_history(
        tables["history_hours"], ["row_id", *HISTORY_VALUE_COLUMNS]
    )
    forecast = get_latest_forecast(tables["forecast_hours"], ["solarradiation"])
    with materialized(history) as history_hours:
        segments = warping.find_shift_segments(
            history_hours, forecast, max_shift, change_cost
        )
        segments = write_table(segments, f"{output_dir}/spells.parquet")
        write_table(
            warping.apply_shift_segments(history_hours, segments),
            f"{output_dir}/history.parquet",
        )
    return segments


def history_forecast_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each predictor's distribution shift between history and forecasts."""
    tables = Tables(spark, data_dir)
    return compute_distribution_shift(tables["history_hours"], tables["forecast_hours"])


def _get_weather_columns(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the history and forecast tables as stored, without ingestion metadata columns."""
    return tuple(
        tables.as_stored(name).drop(*columns)
        for name, columns in _INGESTION_METADATA_COLUMNS.items()
    )
