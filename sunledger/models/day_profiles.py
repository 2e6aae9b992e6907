"""Daily feature vectors holding one weather element's hourly values from 08:00 to 17:00."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_HOUR, LAST_HOUR = 8, 17
PROFILE_HOURS = LAST_HOUR - FIRST_HOUR + 1


def build_day_profiles(hourly_weather: DataFrame, element: str) -> DataFrame:
    """Build a `profile` array per location and date, dropping days with any hour missing."""
    values_sql = ", ".join(
        f"max(if(hour(ts) = {hour}, {element}, null))"
        for hour in range(FIRST_HOUR, LAST_HOUR + 1)
    )
    return (
        hourly_weather.filter(F.hour("ts").between(FIRST_HOUR, LAST_HOUR))
        .groupBy("location", F.to_date("ts").alias("date"))
        .agg(
            F.expr(f"array({values_sql})").alias("profile"),
            F.count(element).alias("values"),
        )
        .filter(F.col("values") == PROFILE_HOURS)
        .drop("values")
    )


def aggregate_profile(agg_func: str) -> Column:
    """Aggregate `profile` arrays element-wise with a SQL function such as `avg`."""
    aggregates_sql = ", ".join(
        f"{agg_func}(profile[{i}])" for i in range(PROFILE_HOURS)
    )
    return F.expr(f"array({aggregates_sql})")
