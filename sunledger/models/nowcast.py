"""Predict each array's next-hour output from the latest forecast and recent meter readings.

The forecast gives the hour's expected output. A regression combines three ratios of actual to
expected output: the most recent, which captures clouds and outages; the weekly, which captures
size and condition; and the one for this hour of day, which captures orientation.

Each reading is bucketed into the first hour that starts after both its event and arrival times.
Features only aggregate buckets up to the predicted hour, so late data cannot leak into them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import to_epoch_hour, from_epoch_hour, is_before_day
from sunledger.functions.measures import clamp
from sunledger.models.regression import ModelSpec, output_model_spec, predict
from sunledger.operators.forecasts import forecast_hour, get_latest_forecast
from sunledger.operators.history import HOUR_KEY
from sunledger.operators.ordered import fold_earlier_rows, max_aggregate
from sunledger.operators.power import READING_KEY, has_capacity, output_share
from sunledger.operators.series import block_window, assign_overlapping_blocks
from sunledger.operators.skew import salted_join
from sunledger.schema import PREDICTORS
from sunledger.sources.workspace import Materializer, scoped_materializer, materialize

_HOURS_PER_WEEK = 7 * 24
# An array is considered stalled if it produces nothing while its expected share exceeds this.
_MIN_SUNLIT_SHARE = 0.05
_SUM_COLUMNS = ("share", "readings", "made", "expected")


def _smoothed_gain_sql(window_name: str, prior: str, weight: float) -> str:
    """Return SQL for actual over expected output in a window, shrunk to `prior` by `weight` hours."""
    return f"(({window_name}_made + {weight} * {prior}) / ({window_name}_expected + {weight}))"


_WEEKLY_GAIN_SQL = _smoothed_gain_sql("week", "1", 1)
_HOUR_OF_DAY_GAIN_SQL = _smoothed_gain_sql("clock", _WEEKLY_GAIN_SQL, 0.2)
_MODEL_SPEC = ModelSpec(
    factors={
        "base": "coalesce(expected, 0)",
        "tuned": f"coalesce(expected, 0) * {_HOUR_OF_DAY_GAIN_SQL}",
        "now": f"least({_smoothed_gain_sql('now', _WEEKLY_GAIN_SQL, 0.1)} / {_WEEKLY_GAIN_SQL}, 2)",
        "today": f"least({_smoothed_gain_sql('day', _WEEKLY_GAIN_SQL, 0.3)} / {_WEEKLY_GAIN_SQL}, 2)",
        "running": "if(stalled, 0, 1)",
        "usual": "coalesce(try_divide(clock_share, clock_readings), 0)",
        "blind": "if(expected IS NULL, 1, 0)",
    },
    features=[
        *(
            f"running * {term}"
            for term in ("base", "tuned", f"base * {_WEEKLY_GAIN_SQL}")
        ),
        *(f"running * tuned * {term}" for term in ("now", "today", "base")),
        "running * usual",
        "running * usual * blind",
        "(1 - running) * tuned",
    ],
    label="least(greatest(known_kw / capacity_kw, 0), 1)",
    result="if(coalesce(expected, usual) <= 0, 0, least(greatest(estimate, 0), 1)) * capacity_kw",
    rule_of_thumb="coalesce(expected, usual)",
)


def nowcast_power(
    readings: DataFrame, arrays: DataFrame, forecast_hours: DataFrame, first_day: date
) -> DataFrame:
    """Return predicted, actual and last known power for every metered hour from `first_day` on.

    The models are trained on readings received and forecasts issued before that day.
    """
    rated_arrays = arrays.filter(has_capacity()).select(
        "array_id", "location", "capacity_kw"
    )
    available_forecasts = forecast_hours.filter(F.col("issued_at") < forecast_hour())
    weather = get_latest_forecast(available_forecasts, PREDICTORS).select(
        *HOUR_KEY, *PREDICTORS
    )
    with scoped_materializer() as materializer:
        rated_readings = salted_join(
            materializer(readings.distinct()),
            rated_arrays,
            ["array_id"],
            spread_by=["ts"],
        )
        is_training = is_before_day(first_day) & is_before_day(first_day, "received_at")
        examples = materializer(
            rated_readings.join(weather, HOUR_KEY, "left").withColumn(
                "teaches", is_training
            )
        )
        sunlit = examples.filter("teaches AND sunelevation > 0 AND power_kw > 0")
        training = sunlit.dropna(subset=list(PREDICTORS)).withColumn(
            "target", output_share()
        )
        scored = predict(output_model_spec().fit(training), examples)
        features = materialize(
            _build_features(
                scored.withColumnRenamed("predicted", "expected"), materializer
            )
        )

    model = _MODEL_SPEC.fit(features.filter(F.col("known_kw").isNotNull()))
    return predict(model, features.filter(~is_before_day(first_day))).select(
        *READING_KEY,
        "actual_kw",
        F.col("last.ts").alias("last_ts"),
        F.col("last.power_kw").alias("last_kw"),
        F.col("predicted").alias("predicted_kw"),
    )


def _build_features(readings: DataFrame, materializer: Materializer) -> DataFrame:
    """Build point-in-time features for each metered hour, as of the start of that hour."""
    windows = {
        "now": ("arrived", block_window("array_id").rangeBetween(-1, 0)),
        "day": ("arrived", block_window("array_id").rangeBetween(-23, 0)),
        "week": ("arrived", block_window("array_id").rangeBetween(-_HOURS_PER_WEEK, 0)),
        "clock": (
            "recurs",
            block_window("array_id", "clock").rangeBetween(-_HOURS_PER_WEEK, 0),
        ),
    }
    rolling_sums = {
        f"{window_name}_{name}": F.zeroifnull(F.sum(f"{role}_{name}").over(window))
        for window_name, (role, window) in windows.items()
        for name in _SUM_COLUMNS
    }
    blocks = assign_overlapping_blocks(
        materializer(_build_timeline(readings)), look_back=_HOURS_PER_WEEK
    )
    with_sums = (
        blocks.withColumn("clock", F.col("hour") % 24)
        .withColumns(rolling_sums)
        .filter("own")
    )
    latest_aggs = {
        f"earlier_{name}": max_aggregate(F.col(name))
        for name in ("last", "last_sunlit")
    }
    with_latest = fold_earlier_rows(
        with_sums, ["array_id"], "hour", "block", **latest_aggs
    )
    return with_latest.filter("metered").select(
        *READING_KEY,
        "capacity_kw",
        "actual_kw",
        "known_kw",
        "expected",
        F.greatest("last", "earlier_last").alias("last"),
        (F.greatest("last_sunlit", "earlier_last_sunlit")["power_kw"] <= 0).alias(
            "stalled"
        ),
        *rolling_sums,
    )


def _build_timeline(readings: DataFrame) -> DataFrame:
    """Aggregate readings per array and hour, bucketing each reading under three roles.

    `own` is its event hour, `arrived` is the first hour in which it is available, and
    `recurs` is the first available hour with the same hour of day as the event.
    """
    event_hour = to_epoch_hour("ts")
    available_hour = to_epoch_hour(F.greatest("ts", "received_at")) + 1
    role_hours = {
        "own": event_hour,
        "arrived": available_hour,
        "recurs": available_hour + F.pmod(event_hour - available_hour, F.lit(24)),
    }
    role_hour_map = F.map_from_arrays(
        F.lit(list(role_hours)), F.array(*role_hours.values())
    )
    has_power = F.col("power_kw").isNotNull()
    share = clamp(output_share(), 0, 1)
    # Exclude outages from the gain: they do not reflect how the array responds to irradiance.
    is_comparable = (F.col("power_kw") > 0) & F.col("expected").isNotNull()
    terms = (
        F.when(has_power, share),
        has_power.cast("int"),
        F.when(is_comparable, share),
        F.when(is_comparable, F.col("expected")),
    )

    def when_role(role: str, value: Column) -> Column:
        return F.when(F.col("role") == role, value)

    arrived_reading = when_role(
        "arrived", F.when(has_power, F.struct("ts", "reading_id", "power_kw"))
    )
    own_reading_id = when_role("own", F.col("reading_id"))
    return (
        readings.select("*", F.explode(role_hour_map).alias("role", "hour"))
        .groupBy("array_id", from_epoch_hour("hour").alias("ts"))
        .agg(
            (F.count(own_reading_id) > 0).alias("metered"),
            F.max("capacity_kw").alias("capacity_kw"),
            F.max(when_role("own", F.col("expected"))).alias("expected"),
            F.max_by("power_kw", own_reading_id).alias("actual_kw"),
            F.max_by("power_kw", F.when(F.col("teaches"), own_reading_id)).alias(
                "known_kw"
            ),
            F.max(arrived_reading).alias("last"),
            F.max(F.when(F.col("expected") > _MIN_SUNLIT_SHARE, arrived_reading)).alias(
                "last_sunlit"
            ),
            *(
                F.sum(when_role(role, term)).alias(f"{role}_{name}")
                for role in ("arrived", "recurs")
                for name, term in zip(_SUM_COLUMNS, terms)
            ),
        )
    )
