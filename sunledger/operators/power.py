"""Join meter readings with hourly weather and analyze array performance."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import is_before_day
from sunledger.functions.geometry import (
    cos_degrees,
    panel_incidence_cosine,
    sin_degrees,
)
from sunledger.functions.measures import floor_to_ten
from sunledger.operators.climate import ratio_to_baseline
from sunledger.operators.history import HOUR_KEY, current_history
from sunledger.operators.newest import latest_per_key
from sunledger.operators.series import find_runs, assign_overlapping_blocks
from sunledger.schema import MAX_RADIATION, PREDICTORS

READING_KEY = ["array_id", "ts"]

# Radiation (W/m^2) at or above which a working array produces clearly measurable output.
MIN_SUNNY_RADIATION = 200

# Reasons for excluding a current reading from the model examples, in evaluation order.
EXCLUSION_REASONS = (
    "unknown_array",
    "no_capacity",
    "no_history",
    "no_power",
    "missing_predictor",
    "sun_down",
)


def has_capacity() -> Column:
    return F.col("capacity_kw") > 0


def output_share() -> Column:
    """Return power as a fraction of rated capacity."""
    return F.try_divide("power_kw", "capacity_kw")


def normalized_irradiance() -> Column:
    """Return radiation as a fraction of the 1000 W/m^2 at which panels are rated."""
    return F.col("solarradiation") / 1000


def train_test_label(first_test_day: date) -> Column:
    return F.when(is_before_day(first_test_day), "train").otherwise("test")


def get_current_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each array and hour, even if its power is null."""
    rows = readings.select(*READING_KEY, "reading_id", "power_kw")
    return latest_per_key(rows, READING_KEY, ["reading_id"])


def get_rated_readings(readings: DataFrame, arrays: DataFrame) -> DataFrame:
    """Join current non-null readings to the arrays that have a positive rated capacity."""
    non_null_readings = get_current_readings(readings).filter(
        F.col("power_kw").isNotNull()
    )
    return non_null_readings.join(arrays.filter(has_capacity()), "array_id")


def get_metered_hours(
    readings: DataFrame,
    arrays: DataFrame,
    history_hours: DataFrame,
    weather_columns: Sequence[str],
) -> DataFrame:
    """Join rated readings to the `weather_columns` for the same location and hour."""
    return get_rated_readings(readings, arrays).join(
        current_history(history_hours, weather_columns), HOUR_KEY
    )


def get_sunny_hours(
    readings: DataFrame,
    arrays: DataFrame,
    history_hours: DataFrame,
    weather_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the metered hours with high but plausible `solarradiation`."""
    hours = get_metered_hours(
        readings, arrays, history_hours, ["solarradiation", *weather_columns]
    )
    return hours.filter(
        F.col("solarradiation").between(MIN_SUNNY_RADIATION, MAX_RADIATION)
    )


def build_examples(
    readings: DataFrame,
    arrays: DataFrame,
    history_hours: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Build model examples from daytime hours with no null predictors; `target` is output share."""
    return (
        get_metered_hours(readings, arrays, history_hours, predictors)
        .filter(F.col("sunelevation") > 0)
        .dropna(subset=list(predictors))
        .select(*READING_KEY, "location", output_share().alias("target"), *predictors)
    )


def screen_readings(
    readings: DataFrame, arrays: DataFrame, history_hours: DataFrame
) -> DataFrame:
    """Return all current readings in the `build_examples` schema, plus any `left_out` reason."""
    failed_checks = (
        F.col("location").isNull(),
        ~has_capacity().eqNullSafe(True),
        F.col("row_id").isNull(),
        F.col("power_kw").isNull(),
        F.expr(" OR ".join(f"{name} IS NULL" for name in PREDICTORS)),
        F.col("sunelevation") <= 0,
    )
    exclusion_reason = F.coalesce(*map(F.when, failed_checks, EXCLUSION_REASONS))
    return (
        get_current_readings(readings)
        .join(arrays, "array_id", "left")
        .join(current_history(history_hours, ["row_id", *PREDICTORS]), HOUR_KEY, "left")
        .select(
            *READING_KEY,
            "location",
            output_share().alias("target"),
            *PREDICTORS,
            exclusion_reason.alias("left_out"),
        )
    )


def build_incidence_features(
    readings: DataFrame, arrays: DataFrame, history_hours: DataFrame
) -> DataFrame:
    """Build solar azimuth and panel incidence angle features for every metered hour."""
    angles = map(F.col, ["sunelevation", "sunazimuth", "tilt_deg", "azimuth_deg"])
    return (
        readings.select(*READING_KEY)
        .distinct()
        .join(arrays, "array_id")
        .join(current_history(history_hours, ["sunelevation", "sunazimuth"]), HOUR_KEY)
        .select(
            *READING_KEY,
            sin_degrees("sunazimuth").alias("azimuth_sin"),
            cos_degrees("sunazimuth").alias("azimuth_cos"),
            panel_incidence_cosine(*angles).alias("incidence"),
        )
    )


def compute_snow_bifacial_gain(
    readings: DataFrame, arrays: DataFrame, history_hours: DataFrame
) -> DataFrame:
    """Compute bifacial and monofacial performance by snow cover, relative to bare ground."""
    snow_depth = F.col("snowdepth")
    snow_cover = (
        F.when(snow_depth <= 0, "bare").when(snow_depth < 2, "thin").otherwise("deep")
    )
    ratio_to_bare = ratio_to_baseline(
        "performance", F.col("ground") == "bare", "bifacial"
    )
    return (
        get_sunny_hours(readings, arrays, history_hours, ["snowdepth"])
        .filter(
            (F.col("power_kw") > 0)
            & snow_depth.isNotNull()
            & F.col("bifacial").isNotNull()
        )
        .groupBy("bifacial", snow_cover.alias("ground"))
        .agg(
            F.count("*").alias("hours"),
            F.count_distinct("array_id").alias("arrays"),
            _performance_ratio(),
        )
        .withColumn("ratio_to_bare", ratio_to_bare)
    )


def compute_heat_wind_effect(
    readings: DataFrame, arrays: DataFrame, history_hours: DataFrame
) -> DataFrame:
    """Compute performance by temperature and wind band, relative to calm at that temperature."""
    temp = F.col("temp")
    wind_speed = F.col("windspeed")
    wind_band = (
        F.when(wind_speed < 5, "calm")
        .when(wind_speed < 10, "breezy")
        .otherwise("windy")
    )
    ratio_to_calm = ratio_to_baseline(
        "performance", F.col("wind") == "calm", "temp_band"
    )
    return (
        get_sunny_hours(readings, arrays, history_hours, ["temp", "windspeed"])
        .filter((F.col("power_kw") > 0) & temp.isNotNull() & wind_speed.isNotNull())
        .groupBy(floor_to_ten(temp).alias("temp_band"), wind_band.alias("wind"))
        .agg(F.count("*").alias("hours"), _performance_ratio())
        .withColumn("ratio_to_calm", ratio_to_calm)
    )


def find_outages(
    readings: DataFrame, arrays: DataFrame, history_hours: DataFrame, min_hours: int = 3
) -> DataFrame:
    """Find runs of sunny hours with no output. Only a sunny hour with output ends a run."""
    hours = get_sunny_hours(readings, arrays, history_hours).select(
        *READING_KEY,
        (F.col("power_kw") <= 0).alias("dead"),
        (F.col("capacity_kw") * normalized_irradiance()).alias("lost_kwh"),
    )
    runs = find_runs(
        assign_overlapping_blocks(hours),
        ["array_id"],
        same=["dead"],
        min_hours=min_hours,
        totals={"lost_kwh": F.sum},
    )
    return runs.filter("dead").drop("dead").withColumnRenamed("hours", "sunny_hours")


def _performance_ratio() -> Column:
    return (F.sum(output_share()) / F.sum(normalized_irradiance())).alias("performance")
