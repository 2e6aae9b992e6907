"""Aggregations over historical weather observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import truncate_to_month
from sunledger.functions.geometry import cos_degrees, sin_degrees
from sunledger.functions.lists import precip_types, sorted_text, union_of
from sunledger.functions.measures import floor_to_ten, bin_percentage
from sunledger.functions.rows import row_per_name
from sunledger.operators.history import HOUR_KEY, current_history
from sunledger.operators.newest import top_n_per_key
from sunledger.operators.series import (
    block_window,
    find_runs,
    assign_overlapping_blocks,
)
from sunledger.schema import MAX_RADIATION


def has_plausible_radiation() -> Column:
    return F.col("solarradiation").between(0, MAX_RADIATION)


def ratio_to_baseline(
    value_col: str, is_baseline: Column, partition_col: str
) -> Column:
    """Divide `value_col` by its value in the partition's baseline row. Meant for small binned tables."""
    baseline = F.max(F.when(is_baseline, F.col(value_col))).over(
        Window.partitionBy(partition_col)
    )
    return F.try_divide(value_col, baseline)


def summarize_daily_weather(history_hours: DataFrame) -> DataFrame:
    """Aggregate weather per location and date. Wind is vector-averaged, so 0° equals 360°."""
    columns = [
        "temp",
        "precip",
        "windspeed",
        "winddir",
        "solarradiation",
        "sunelevation",
    ]
    wind_speed = F.when(F.col("winddir").between(0, 360), F.col("windspeed"))
    daily_groups = current_history(history_hours, columns).groupBy(
        "location", F.to_date("ts").alias("date")
    )
    return daily_groups.agg(
        F.count("*").alias("hours"),
        F.count_if(F.col("sunelevation") > 0).alias("daylight_hours"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.avg("temp").alias("temp_mean"),
        F.sum("precip").alias("precip_total"),
        (F.sum("solarradiation") / 1000).alias("insolation_kwh_m2"),
        F.avg(wind_speed * sin_degrees("winddir")).alias("wind_east"),
        F.avg(wind_speed * cos_degrees("winddir")).alias("wind_north"),
    )


def roll_up_solar_resource(history_hours: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up monthly insolation to location, district and fleet level from per-location totals."""
    radiation = F.col("solarradiation")
    monthly = (
        current_history(history_hours, ["solarradiation"])
        .filter(radiation.isNotNull())
        .groupBy("location", truncate_to_month("ts").alias("month"))
        .agg(
            F.count("*").alias("hours"),
            F.sum(radiation).alias("total"),
            F.max(radiation).alias("peak"),
        )
    )
    rollup_keys = {
        "location": F.col("location"),
        "district": F.coalesce("district", F.lit("unknown")),
        "fleet": F.lit("all"),
    }
    return (
        monthly.join(sites, "location", "left")
        .select(
            "*",
            row_per_name(
                "level", rollup_keys, lambda level: {"place": rollup_keys[level]}
            ),
        )
        .groupBy("level", "place", "month")
        .agg(
            F.sum("hours").alias("hours"),
            F.count("*").alias("locations"),
            (F.sum("total") / F.sum("hours") * 24 / 1000).alias("daily_kwh_m2"),
            F.max("peak").alias("peak_radiation"),
        )
    )


def compute_hourly_anomalies(
    history_hours: DataFrame, min_samples: int = 5
) -> DataFrame:
    """Compute temperature and radiation z-scores against the mean for each location, month and hour.

    Each window partition holds at most 31 rows per year, so no location causes skew.
    """
    window = Window.partitionBy("location", F.month("ts"), F.hour("ts"))
    metrics = []
    for prefix, element in {"temp": "temp", "radiation": "solarradiation"}.items():
        mean = F.avg(element).over(window)
        has_min_samples = F.count(element).over(window) >= min_samples
        has_variance = F.min(element).over(window) < F.max(element).over(window)
        z_score = F.try_divide(
            F.col(element) - mean, F.stddev_samp(element).over(window)
        )
        metrics += [
            mean.alias(f"{prefix}_normal"),
            F.when(has_min_samples & has_variance, z_score).alias(f"{prefix}_z"),
        ]
    return current_history(history_hours, ["temp", "solarradiation"]).select(
        *HOUR_KEY, *metrics
    )


def find_precip_episodes(history_hours: DataFrame, max_step: int = 3) -> DataFrame:
    """Sessionize hours with precipitation into episodes, splitting at steps over `max_step` hours."""
    precip = F.col("precip")
    wet_hours = current_history(history_hours, ["precip", "preciptype"]).filter(
        precip > 0
    )
    episodes = find_runs(
        assign_overlapping_blocks(wet_hours).withColumns(
            {
                "precip_total": precip,
                "precip_peak": precip,
                "types": precip_types("preciptype"),
            }
        ),
        keys=["location"],
        max_step=max_step,
        totals={"precip_total": F.sum, "precip_peak": F.max, "types": union_of},
    )
    episodes = episodes.withColumn("types", sorted_text("types"))
    return episodes.withColumnRenamed("hours", "wet_hours")


def find_top_ramps(history_hours: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` largest hour-over-hour radiation changes for each location."""
    history = current_history(history_hours, ["solarradiation"]).filter(
        has_plausible_radiation()
    )
    previous_hour_window = block_window("location").rangeBetween(-1, -1)
    ramps = (
        assign_overlapping_blocks(history, look_back=1)
        .withColumnRenamed("solarradiation", "radiation_after")
        .withColumn(
            "radiation_before", F.max("radiation_after").over(previous_hour_window)
        )
        .withColumn("change", F.col("radiation_after") - F.col("radiation_before"))
        .filter(F.col("own") & (F.col("change") != 0))
    )
    return top_n_per_key(
        ramps, ["location"], [F.abs("change").desc(), "ts"], top_n
    ).select("location", "rank", "ts", "radiation_before", "radiation_after", "change")


def compute_cloud_irradiance_curve(history_hours: DataFrame) -> DataFrame:
    """Compute mean radiation and its ratio to clear sky, by sun elevation and cloud cover bin."""
    elevation = F.col("sunelevation")
    cloud_cover = F.col("cloudcover")
    clear_sky_ratio = ratio_to_baseline(
        "mean_radiation", F.col("cloud_band") == 0, "elevation_band"
    )
    return (
        current_history(history_hours, ["sunelevation", "cloudcover", "solarradiation"])
        .filter(
            (elevation > 0) & cloud_cover.between(0, 100) & has_plausible_radiation()
        )
        .groupBy(
            floor_to_ten(elevation).alias("elevation_band"),
            bin_percentage(cloud_cover).alias("cloud_band"),
        )
        .agg(
            F.count("*").alias("hours"), F.avg("solarradiation").alias("mean_radiation")
        )
        .withColumn("ratio_to_clear", clear_sky_ratio)
    )
