"""Build a continuous hourly output series per array, imputing missing and invalid readings.

An estimate is the physical model's expected output for the hour's weather, scaled by the array's
gain at that hour of day. Without weather data it falls back to the array's mean output for that
hour of day and month, then to the fleet mean. Only `measured` hours are used for fitting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger import settings
from sunledger.functions.clock import to_epoch_hour, from_epoch_hour, truncate_to_month
from sunledger.functions.measures import clamp
from sunledger.models.physics import WEATHER_COLUMNS, expected_share
from sunledger.operators.history import HOUR_KEY, current_history
from sunledger.operators.power import (
    READING_KEY,
    get_current_readings,
    has_capacity,
    output_share,
)
from sunledger.operators.skew import salted_join
from sunledger.sources.workspace import Materializer

HOLDOUT_INTERVAL = 7

_SLOT_KEY = ["array_id", "season", "clock"]
# Weight of the prior, in hours at rated power, when shrinking a gain towards the coarser estimate.
_PRIOR_HOURS = 1.0


def impute_meter_gaps(
    readings: DataFrame,
    arrays: DataFrame,
    history_hours: DataFrame,
    materializer: Materializer,
    test_every: int = HOLDOUT_INTERVAL,
) -> DataFrame:
    """Return every hour from each rated array's first reading to its last, with gaps imputed.

    `status` is `missing`, `spike` (above rated power), `test` or `measured`. All but measured hours
    get an `estimate_kw`, which becomes `filled_kw` for missing and spike hours. A day is held out
    to evaluate the estimates when its day of month plus the array id is divisible by `test_every`;
    pass 0 to disable the holdout. The result depends on intermediate data held by `materializer`.
    """
    power, status = F.col("power_kw"), F.col("status")
    status_expr = F.when(power.isNull(), "missing").when(
        power > F.col("capacity_kw"), "spike"
    )
    if test_every:
        holdout_key = F.col("array_id") % test_every + F.dayofmonth("ts")
        status_expr = status_expr.when(holdout_key % test_every == 0, "test")
    hours = materializer(
        _build_hourly_grid(readings, arrays)
        .join(current_history(history_hours, WEATHER_COLUMNS), HOUR_KEY, "left")
        .select(*READING_KEY, "capacity_kw", expected_share().alias("expected"))
        .join(get_current_readings(readings).drop("reading_id"), READING_KEY, "left")
        .withColumns({"season": F.month("ts"), "clock": F.hour("ts")})
        .withColumn("status", status_expr.otherwise("measured"))
    )

    baselines = _estimate_slot_baselines(materializer(_aggregate_by_slot(hours)))
    share = F.coalesce(F.col("expected") * F.col("gain"), "usual")
    estimate = F.when(status != "measured", clamp(share, 0, 1) * F.col("capacity_kw"))
    filled = F.when(status.isin("missing", "spike"), estimate).otherwise(power)
    return salted_join(
        hours, baselines, _SLOT_KEY, spread_by=["ts"], counts=baselines
    ).select(
        *READING_KEY,
        status,
        power,
        estimate.alias("estimate_kw"),
        filled.alias("filled_kw")
    )


def aggregate_monthly_energy(series: DataFrame) -> DataFrame:
    """Sum each array's monthly energy in kWh, split into metered and estimated amounts."""
    is_estimated = F.col("status").isin("missing", "spike")

    def sum_energy(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("filled_kw")).otherwise(0))

    return series.groupBy("array_id", truncate_to_month("ts").alias("month")).agg(
        F.count("*").alias("hours"),
        F.count_if(is_estimated).alias("estimated_hours"),
        sum_energy(~is_estimated).alias("metered_kwh"),
        sum_energy(is_estimated).alias("estimated_kwh"),
        F.sum("filled_kw").alias("total_kwh"),
    )


def _build_hourly_grid(readings: DataFrame, arrays: DataFrame) -> DataFrame:
    """Generate a row per rated array and hour in its reading range, partitioned by time block."""
    block_size = settings.block_hours(readings.sparkSession)
    block = F.col("block")
    num_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first, last = F.col("first"), F.col("last")
    hours = F.sequence(
        F.greatest(first, block * block_size),
        F.least(last, block * block_size + block_size - 1),
    )
    return (
        readings.groupBy("array_id")
        .agg(
            to_epoch_hour(F.min("ts")).alias("first"),
            to_epoch_hour(F.max("ts")).alias("last"),
        )
        .join(arrays.filter(has_capacity()), "array_id")
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.floor(first / block_size), F.floor(last / block_size))
            ),
        )
        .repartition(num_partitions, "array_id", "block")
        .withColumn("hour", F.explode(hours))
        .select(*arrays.columns, from_epoch_hour("hour").alias("ts"))
    )


def _aggregate_by_slot(hours: DataFrame) -> DataFrame:
    """Sum measured and expected output per array, month of year and hour of day."""
    share = F.when(F.col("status") == "measured", output_share())
    # Exclude outages from the gain: they do not reflect how a working array responds to weather.
    is_producing = (share > 0) & (F.col("expected") > 0)
    return hours.groupBy(*_SLOT_KEY).agg(
        F.count("*").alias("count"),
        F.count(share).alias("measured"),
        F.sum(share).alias("shares"),
        F.sum(F.when(is_producing, share)).alias("made"),
        F.sum(F.when(is_producing, F.col("expected"))).alias("foreseen"),
    )


def _estimate_slot_baselines(slot_sums: DataFrame) -> DataFrame:
    """Estimate each slot's `gain` over expected output and mean share of rated power (`usual`).

    Window partitions are bounded by the 288 slots per array. Only 24 fleet means are collected.
    """
    mean_share = F.try_divide(F.sum("shares"), F.sum("measured"))
    fleet_means = dict(slot_sums.groupBy("clock").agg(mean_share).collect())
    fleet_mean = F.lit([fleet_means.get(hour) or 0.0 for hour in range(24)])[
        F.col("clock")
    ]

    def window_sum(column: str, *keys: str) -> Column:
        return F.zeroifnull(F.sum(column).over(Window.partitionBy("array_id", *keys)))

    def smoothed_gain(prior: Column, *keys: str) -> Column:
        actual = window_sum("made", *keys)
        expected = window_sum("foreseen", *keys)
        return (actual + prior * _PRIOR_HOURS) / (expected + _PRIOR_HOURS)

    annual_mean = F.try_divide(
        window_sum("shares", "clock"), window_sum("measured", "clock")
    )
    baseline_share = F.coalesce(
        F.try_divide("shares", "measured"), annual_mean, fleet_mean
    )
    with_overall_gain = slot_sums.withColumn("overall", smoothed_gain(F.lit(1.0)))
    hourly_gain = smoothed_gain(F.col("overall"), "clock")
    return with_overall_gain.select(
        *_SLOT_KEY, "count", hourly_gain.alias("gain"), baseline_share.alias("usual")
    )
