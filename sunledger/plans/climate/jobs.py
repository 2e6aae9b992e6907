"""Jobs that summarise the weather."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.models.analogs import find_analog_days
from sunledger.models.day_types import cluster_day_types
from sunledger.operators import climate
from sunledger.sources.arrow import create_small_dataframe
from sunledger.sources.tables import Tables
from sunledger.sources.workspace import resolve_output_folder, write_table


def daily_weather_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate history to one row per location and day. Writes `daily_weather`."""
    daily_weather = climate.summarize_daily_weather(
        Tables(spark, data_dir)["history_hours"]
    )
    return write_table(
        daily_weather, f"{resolve_output_folder(spark, output)}/daily_weather.parquet"
    )


def solar_resource_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly solar resource by location, by district and for the whole fleet."""
    tables = Tables(spark, data_dir)
    return climate.roll_up_solar_resource(tables["history_hours"], tables["sites"])


def hourly_climate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly temperature and radiation with the climate normal for the place and time."""
    return climate.compute_hourly_anomalies(Tables(spark, data_dir)["history_hours"])


def precip_episodes(spark: SparkSession, data_dir: str, max_step: int = 3) -> DataFrame:
    """Group wet hours into episodes, with their duration, amount and precipitation types."""
    return climate.find_precip_episodes(
        Tables(spark, data_dir)["history_hours"], max_step
    )


def top_irradiance_ramps(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each location's largest hour-to-hour changes in irradiance."""
    return climate.find_top_ramps(Tables(spark, data_dir)["history_hours"], count)


def cloud_irradiance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how radiation varies with cloud cover at a given sun elevation."""
    return climate.compute_cloud_irradiance_curve(
        Tables(spark, data_dir)["history_hours"]
    )


def weather_day_types(
    spark: SparkSession, data_dir: str, output: str | None = None, types: int = 5
) -> DataFrame:
    """Cluster days by their cloud profile, from clear to overcast. Writes `mean_profiles`."""
    labeled_days, centroids = cluster_day_types(
        Tables(spark, data_dir)["history_hours"], types
    )
    profiles = create_small_dataframe(
        spark, enumerate(centroids), "day_type int, cloudcover array<double>"
    )
    write_table(
        profiles, f"{resolve_output_folder(spark, output)}/mean_profiles.parquet"
    )
    return labeled_days


def approx_analog_days(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """For each location's next forecast day, find the most similar past days at any location."""
    tables = Tables(spark, data_dir)
    return find_analog_days(tables["forecast_hours"], tables["history_hours"], count)
