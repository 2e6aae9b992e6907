"""Physical model of a healthy array's hourly output, from its specs and weather, without meter data.

Radiation is decomposed into direct and diffuse components (Erbs et al., 1982) and transposed to the
plane of array with an isotropic sky model (Liu and Jordan, 1963). Output is then derated for snow
and cell temperature (Faiman, 2008).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.geometry import (
    cos_degrees,
    panel_incidence_cosine,
    sin_degrees,
)
from sunledger.functions.measures import clamp
from sunledger.operators.history import current_history, add_hour_key
from sunledger.operators.power import READING_KEY, get_current_readings, has_capacity
from sunledger.operators.skew import salted_join
from sunledger.schema import MAX_RADIATION

WEATHER_COLUMNS = (
    "solarradiation",
    "sunelevation",
    "sunazimuth",
    "temp",
    "windspeed",
    "snow",
    "snowdepth",
)

# Typical values: extraterrestrial irradiance in W/m², albedo of bare and snowy ground, relative
# rear-side efficiency, Faiman heat loss coefficients (still air and per m/s of wind), power loss
# per °C of cell temperature, and efficiency after soiling, wiring and inverter losses.
_SOLAR_CONSTANT = 1361
_BARE_ALBEDO, _SNOW_ALBEDO = 0.2, 0.7
_BIFACIALITY = 0.7
_STILL_COOLING, _WIND_COOLING = 25.0, 6.84
_TEMP_LOSS_COEFFICIENT = 0.004
_SYSTEM_EFFICIENCY = 0.86
# Unshaded fraction of the ground behind a row, and fraction of a flat panel covered during snowfall.
_SUNLIT_GROUND_FRACTION = 0.6
_SNOW_COVER = 0.75
_DEFAULT_TILT = 25


def expected_share() -> Column:
    """Return expected output as a fraction of rated power, from array columns and `WEATHER_COLUMNS`.

    The result is null if radiation or sun position is missing, 0 at night, and otherwise in [0, 1].
    Panels with an unknown azimuth are treated as horizontal; other missing inputs use defaults.
    """
    elevation = F.col("sunelevation")
    clamped_tilt = clamp(F.coalesce("tilt_deg", F.lit(_DEFAULT_TILT)), 0, 90)
    tilt = F.when(F.isnotnull("azimuth_deg"), clamped_tilt).otherwise(0.0)
    snow_coverage = F.when(
        F.col("snow") > 0, _SNOW_COVER * cos_degrees(tilt)
    ).otherwise(0)
    irradiance = _plane_of_array_irradiance(tilt) * (1 - snow_coverage)

    air_temp_c = (clamp(F.coalesce("temp", F.lit(50)), -60, 130) - 32) / 1.8
    wind_speed_mps = clamp(F.coalesce("windspeed", F.lit(5)), 0, 60) * 0.447
    cell_temp_c = air_temp_c + irradiance / (
        _STILL_COOLING + _WIND_COOLING * wind_speed_mps
    )
    capacity_factor = (
        irradiance
        / 1000
        * (1 - _TEMP_LOSS_COEFFICIENT * (cell_temp_c - 25))
        * _SYSTEM_EFFICIENCY
    )
    has_inputs = F.isnotnull("solarradiation") & F.isnotnull("sunazimuth")
    return F.when(has_inputs & (elevation > 0), clamp(capacity_factor, 0, 1)).when(
        has_inputs & (elevation <= 0), 0.0
    )


def compute_expected_output(
    arrays: DataFrame, history_hours: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return `expected_kw` per rated array and history hour, with `actual_kw` where metered."""
    rated_arrays = arrays.filter(has_capacity())
    # The join outputs hours * arrays rows per location, so use that product to detect hot keys.
    join_sizes = (
        add_hour_key(history_hours)
        .groupBy("location")
        .agg(F.count("*").alias("hours"))
        .join(
            rated_arrays.groupBy("location").agg(F.count("*").alias("arrays")),
            "location",
        )
        .selectExpr("location", "hours * arrays AS count")
    )
    weather = current_history(history_hours, WEATHER_COLUMNS)
    array_hours = salted_join(
        weather, rated_arrays, ["location"], spread_by=["ts"], counts=join_sizes
    )
    expected = (expected_share() * F.col("capacity_kw")).alias("expected_kw")
    metered = get_current_readings(readings).select(
        *READING_KEY, F.col("power_kw").alias("actual_kw")
    )
    return array_hours.select(*READING_KEY, expected).join(metered, READING_KEY, "left")


def compute_performance_ratios(hourly: DataFrame) -> DataFrame:
    """Return each array's expected energy and its actual-to-expected ratio over hours with both."""
    expected = F.col("expected_kw")
    actual = F.col("actual_kw")
    has_both = expected.isNotNull() & actual.isNotNull()
    ratio = F.try_divide(
        F.sum(F.when(has_both, actual)), F.sum(F.when(has_both, expected))
    )
    return hourly.groupBy("array_id").agg(
        F.count(expected).alias("hours"),
        F.sum(expected).alias("expected_kwh"),
        F.count_if(has_both).alias("metered_hours"),
        ratio.alias("performance_ratio"),
    )


def _plane_of_array_irradiance(tilt: Column) -> Column:
    """Sum beam, diffuse and ground-reflected irradiance in W/m², including any bifacial gain."""
    elevation = F.col("sunelevation")
    radiation = clamp(F.col("solarradiation"), 0, MAX_RADIATION)
    # Near the horizon, dividing by sin(elevation) would amplify any error in the radiation.
    sin_elevation = sin_degrees(clamp(elevation, 5, 90))
    diffuse = radiation * _diffuse_fraction(
        radiation / (_SOLAR_CONSTANT * sin_elevation)
    )
    beam = F.least((radiation - diffuse) / sin_elevation, F.lit(_SOLAR_CONSTANT))
    cos_incidence = panel_incidence_cosine(
        elevation, F.col("sunazimuth"), tilt, F.zeroifnull("azimuth_deg")
    )
    ground_snow_fraction = clamp(F.col("snowdepth"), 0, 1)
    reflected = radiation * (
        _BARE_ALBEDO + (_SNOW_ALBEDO - _BARE_ALBEDO) * ground_snow_fraction
    )
    sky_view = (1 + cos_degrees(tilt)) / 2
    front = beam * cos_incidence + diffuse * sky_view + reflected * (1 - sky_view)
    rear = diffuse * (1 - sky_view) + reflected * sky_view * _SUNLIT_GROUND_FRACTION
    return front + F.when(F.col("bifacial"), _BIFACIALITY * rear).otherwise(0)


def _diffuse_fraction(clearness: Column) -> Column:
    """Estimate the diffuse fraction from the clearness index (Erbs, Klein and Duffie correlation)."""
    polynomial = F.lit(0.0)
    for coefficient in (12.336, -16.638, 4.388, -0.1604, 0.9511):
        polynomial = polynomial * clearness + coefficient
    overcast = 1 - 0.09 * clearness
    return (
        F.when(clearness <= 0.22, overcast)
        .when(clearness <= 0.8, polynomial)
        .otherwise(0.165)
    )
