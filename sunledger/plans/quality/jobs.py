"""Jobs that detect data quality issues in weather history and meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators import history, quality
from sunledger.sources.tables import Tables
from sunledger.sources.workspace import resolve_output_folder, write_table


def validate_history_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every history row against the plausible range of each element.

    Writes valid rows to `clean` and invalid rows, with their violations, to `quarantine`.
    Returns one row per violation.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    valid_df, invalid_df = quality.split_by_ranges(
        tables["history_hours"], tables["weather_elements"]
    )
    write_table(valid_df, f"{output_dir}/clean.parquet")
    return (
        write_table(invalid_df, f"{output_dir}/quarantine.parquet")
        .select("row_id", F.col("name").alias("location"), F.inline("problems"))
        .select("row_id", "element", "location", "problem", "value")
    )


def history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List predictor values revised by a later export, after models may have used them."""
    return history.find_revisions(Tables(spark, data_dir)["history_hours"])


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_hours: int = 6
) -> DataFrame:
    """Find runs of consecutive hours with constant temperature, humidity or wind speed."""
    return quality.find_stuck_sensor_runs(
        Tables(spark, data_dir)["history_hours"], min_hours=min_hours
    )


def neighbour_temp_check(
    spark: SparkSession, data_dir: str, tolerance: float = 10.0
) -> DataFrame:
    """Flag temperature outliers relative to other sites in the same district and hour."""
    tables = Tables(spark, data_dir)
    return quality.find_district_temp_outliers(
        tables["history_hours"], tables["sites"], tolerance
    )


def temp_sensor_drift(
    spark: SparkSession, data_dir: str, tolerance: float = 4.0, min_hours: int = 6
) -> DataFrame:
    """Find days when a site's temperature was consistently above or below its district's."""
    tables = Tables(spark, data_dir)
    return quality.detect_temp_sensor_drift(
        tables["history_hours"], tables["sites"], tolerance, min_hours
    )


def meter_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how reliable each array's meter is as a source of training labels."""
    tables = Tables(spark, data_dir)
    return quality.summarize_meter_quality(
        tables["power_readings"], tables["pv_arrays"]
    )
