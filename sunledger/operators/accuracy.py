"""Forecast accuracy metrics, measured against observed history.

Both sides are deduplicated before they are joined on location and hour, so the
rows of a hot location are distributed across all of its hours.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.lists import has_item, precip_types
from sunledger.functions.measures import bin_percentage, root_mean_square
from sunledger.functions.rows import row_per_name
from sunledger.operators.features import with_type_text
from sunledger.operators.forecasts import (
    ROW_KEY,
    get_day_ahead_forecast,
    get_predicted_hours,
)
from sunledger.operators.history import HOUR_KEY, current_history
from sunledger.operators.sketches import quantile_columns, quantile_sketch
from sunledger.operators.skew import salted_join

# Sampling one in this many rows is enough to detect hot join keys.
_ROWS_PER_SAMPLE = 256


def get_observations(history_hours: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return current history with `columns` renamed to `observed_<column>`."""
    renames = {name: f"observed_{name}" for name in columns}
    return current_history(history_hours, columns).withColumnsRenamed(renames)


def join_day_ahead_observed(
    forecast_hours: DataFrame, history_hours: DataFrame, element: str
) -> DataFrame:
    """Join each hour's day-ahead and observed values. Both sides are already co-partitioned."""
    forecast = get_day_ahead_forecast(forecast_hours, [element])
    return forecast.join(get_observations(history_hours, [element]), HOUR_KEY)


def join_observations(
    forecast: DataFrame,
    history_hours: DataFrame,
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join forecast rows from any number of snapshots to the observations for their hour.

    Hours covered by many snapshots are salted across several tasks.
    """
    sample = forecast.filter(F.xxhash64(*ROW_KEY) % _ROWS_PER_SAMPLE == 0)
    key_counts = sample.groupBy(*HOUR_KEY).count()
    observed = get_observations(history_hours, columns)
    return salted_join(forecast, observed, HOUR_KEY, how, ROW_KEY, key_counts)


def forecast_error(element: str) -> Column:
    return F.col(element) - F.col(f"observed_{element}")


def compute_error_by_lead(
    forecast_hours: DataFrame,
    history_hours: DataFrame,
    elements: Sequence[str] = ("temp", "windspeed", "cloudcover", "solarradiation"),
) -> DataFrame:
    """Compute bias, MAE and RMSE per location, lead time in days and weather element."""

    def error_metrics(element: str) -> Column:
        error = forecast_error(element)
        return F.struct(
            F.count(error).alias("pairs"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            root_mean_square(error).alias("rmse"),
        ).alias(element)

    group_keys = ["location", "lead_days"]
    return (
        join_observations(
            get_predicted_hours(forecast_hours, elements), history_hours, elements
        )
        .groupBy(*group_keys)
        .agg(*map(error_metrics, elements))
        .select(
            *group_keys,
            row_per_name("element", elements, lambda e: {"summary": F.col(e)}),
        )
        .select(*group_keys, "element", "summary.*")
        .filter(F.col("pairs") > 0)
    )


def compute_skill_vs_persistence(
    forecast_hours: DataFrame, history_hours: DataFrame
) -> DataFrame:
    """Compare day-ahead radiation MAE with a 24-hour persistence baseline, per location."""
    history = current_history(history_hours, ["solarradiation", "sunelevation"])
    radiation = F.col("solarradiation")
    is_daytime = F.col("sunelevation") > 0
    is_persistence = F.col("days_on") == 1
    # Emit each hour twice: as an observation and as the next day's persistence forecast.
    exploded = history.withColumn("days_on", F.explode(F.lit([0, 1]))).select(
        "location",
        F.timestamp_add("HOUR", 24 * F.col("days_on"), "ts").alias("ts"),
        F.when(~is_persistence & is_daytime, radiation).alias("observed"),
        F.when(is_persistence, radiation).alias("persistence"),
    )
    forecast = get_day_ahead_forecast(forecast_hours, ["solarradiation"])
    mae_columns = [
        F.avg(F.abs(F.col(method) - F.col("observed"))).alias(f"{method}_mae")
        for method in ("forecast", "persistence")
    ]
    return (
        exploded.groupBy(*HOUR_KEY)
        .agg(*(F.max(name).alias(name) for name in ("observed", "persistence")))
        .join(forecast.withColumnRenamed("solarradiation", "forecast"), HOUR_KEY)
        .dropna(subset=["observed", "forecast", "persistence"])
        .groupBy("location")
        .agg(F.count("*").alias("hours"), *mae_columns)
        .withColumn("skill", 1 - F.try_divide("forecast_mae", "persistence_mae"))
    )


def compute_probability_calibration(
    forecast_hours: DataFrame, history_hours: DataFrame
) -> DataFrame:
    """Compute observed precipitation frequency and Brier score by lead time and probability bin."""
    probability_pct = F.col("precipprob")
    forecast = get_predicted_hours(
        forecast_hours.filter(probability_pct.between(0, 100)), ["precipprob"]
    )
    probability = probability_pct / 100
    outcome = (F.col("observed_precip") > 0).cast("double")
    return (
        join_observations(forecast, history_hours, ["precip"])
        .filter(outcome.isNotNull())
        .groupBy("lead_days", bin_percentage(probability_pct).alias("band"))
        .agg(
            F.count("*").alias("pairs"),
            F.avg(probability).alias("mean_probability"),
            F.avg(outcome).alias("observed_share"),
            F.avg((probability - outcome) ** 2).alias("brier"),
        )
    )


def compute_precip_confusion_matrix(
    forecast_hours: DataFrame, history_hours: DataFrame
) -> DataFrame:
    """Count hours by observed and day-ahead precipitation type, with shares per observed type."""

    def classify_precip(column: str) -> Column:
        types = precip_types(column)
        has_rain = has_item(types, "rain")
        has_snow = has_item(types, "snow")
        category = (
            F.when(has_rain & has_snow, "mixed")
            .when(has_rain, "rain")
            .when(has_snow, "snow")
        )
        return category.when(F.array_size(types) > 0, "other").otherwise("none")

    observed_type_total = F.sum("hours").over(Window.partitionBy("observed_type"))
    return (
        join_day_ahead_observed(
            with_type_text(forecast_hours), history_hours, "preciptype"
        )
        .groupBy(
            classify_precip("observed_preciptype").alias("observed_type"),
            classify_precip("preciptype").alias("forecast_type"),
        )
        .agg(F.count("*").alias("hours"))
        .withColumn("share", F.col("hours") / observed_type_total)
    )


def estimate_radiation_error_bands(
    forecast_hours: DataFrame,
    history_hours: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Estimate quantiles of the daytime radiation error by lead time and forecast sky condition."""
    cloud_cover = F.col("cloudcover")
    error = forecast_error("solarradiation")
    daytime = forecast_hours.filter(
        (F.col("sunelevation") > 0) & cloud_cover.isNotNull()
    )
    forecast = get_predicted_hours(daytime, ["cloudcover", "solarradiation"])
    sky_condition = (
        F.when(cloud_cover < 25, "clear")
        .when(cloud_cover < 75, "broken")
        .otherwise("overcast")
    )
    return (
        join_observations(forecast, history_hours, ["solarradiation"])
        .filter(error.isNotNull())
        .groupBy("lead_days", sky_condition.alias("sky"))
        .agg(
            F.count("*").alias("n"),
            quantile_sketch(error, percentiles).alias("quantiles"),
        )
        .select("lead_days", "sky", "n", *quantile_columns("quantiles", percentiles))
    )


def track_adaptive_bias(
    forecast_hours: DataFrame,
    history_hours: DataFrame,
    smoothing_factor: float = 0.2,
    max_residual: float = 5.0,
) -> DataFrame:
    """Track each location's day-ahead temperature bias with daily exponential smoothing.

    Each day's residual (error minus current bias) is clipped to +/- `max_residual`.
    Clipping makes the recurrence sequential, so it runs last, on one row per location
    and day. Rows are streamed in order, with only the current bias kept as state.
    """
    daily_errors = (
        join_day_ahead_observed(forecast_hours, history_hours, "temp")
        .filter(forecast_error("temp").isNotNull())
        .groupBy("location", F.to_date("ts").alias("date"))
        .agg(F.count("*").alias("hours"), F.avg(forecast_error("temp")).alias("error"))
    )

    def add_bias_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_location, bias = None, 0.0
        for batch in batches:
            bias_before, bias_after = [], []
            for location, error in zip(
                batch["location"].to_pylist(), batch["error"].to_pylist()
            ):
                if location != current_location:
                    current_location, bias = location, 0.0
                bias_before.append(bias)
                bias += smoothing_factor * max(
                    -max_residual, min(max_residual, error - bias)
                )
                bias_after.append(bias)
            batch = batch.append_column("bias_before", pa.array(bias_before))
            yield batch.append_column("bias_after", pa.array(bias_after))

    schema = f"{daily_errors.schema.toDDL()}, bias_before double, bias_after double"
    sorted_errors = daily_errors.repartition("location").sortWithinPartitions(
        "location", "date"
    )
    return sorted_errors.mapInArrow(add_bias_columns, schema)
