"""Jobs that analyse how sites relate to each other and to weather stations."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import neighbours, spelling, stations
from sunledger.sources.tables import Tables


def station_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much of the history data depends on each weather station."""
    return stations.summarize_station_usage(Tables(spark, data_dir)["history_hours"])


def station_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations connected by shared stations, to avoid leakage across a train/test split."""
    return stations.find_station_sharing_groups(
        Tables(spark, data_dir)["history_hours"]
    )


def nearest_sites(
    spark: SparkSession, data_dir: str, count: int = 3, max_km: float = 30.0
) -> DataFrame:
    """Find each site's nearest neighbours, whose weather data can serve as a fallback."""
    return neighbours.find_nearest_sites(
        Tables(spark, data_dir)["sites"], count, max_km
    )


def match_misspelt_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown locations in history and requests, and fuzzy-match each to a known site.

    Joins on location require an exact match, so these rows are dropped until they are corrected.
    """
    tables = Tables(spark, data_dir)
    history = tables["history_hours"].selectExpr(
        "'history_hours' AS table_name", "name AS location"
    )
    requests = tables["forecast_requests"].selectExpr("'forecast_requests'", "location")
    return spelling.match_locations(history.union(requests), tables["sites"])
