"""Estimate panel tilt and azimuth from how output varies with the sun's position.

Direct irradiance on a panel is the dot product of the sun's direction and the panel's normal.
Output is therefore linear in the normal's three components, and one aggregation per array
gives the sufficient statistics for a least-squares fit. The fit does not use recorded angles.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.geometry import cos_degrees, sin_degrees
from sunledger.functions.measures import clamp
from sunledger.operators.power import output_share, normalized_irradiance

WEATHER_COLUMNS = ("sunelevation", "sunazimuth", "cloudcover", "temp", "snowdepth")

# Typical values for the clear-sky diffuse fraction, ground albedo, cell temperature rise
# under one sun (degrees Celsius), and fractional output loss per degree Celsius.
_CLEAR_SKY_DIFFUSE_FRACTION = 0.15
_ALBEDO = 0.2
_CELL_TEMP_RISE = 25
_TEMP_LOSS_COEFFICIENT = 0.004
# Down-weight hours with snow on the ground, since it may also cover the panels.
_SNOW_WEIGHT = 0.05
# Keeps the system non-singular and favours zero tilt along directions with no sun observations.
_RIDGE_PENALTY = 1e-4


def panel_orientation(sunny_hours: DataFrame, min_hours: int = 48) -> DataFrame:
    """Compute `estimated_tilt` and `estimated_azimuth` for each array with enough valid hours.

    `sunny_hours` must include `WEATHER_COLUMNS`. The recorded angles are only passed through.
    """
    cloud_fraction = clamp(F.coalesce("cloudcover", F.lit(50)), 0, 100) / 100
    diffuse_fraction = (
        _CLEAR_SKY_DIFFUSE_FRACTION
        + (1 - _CLEAR_SKY_DIFFUSE_FRACTION) * cloud_fraction**2
    )
    lateral_beam = (
        normalized_irradiance()
        * (1 - diffuse_fraction)
        / F.tan(F.radians(clamp(F.col("sunelevation"), 6, 90)))
    )
    cell_temp_delta = (
        clamp(F.coalesce("temp", F.lit(50)), -40, 120) - 77
    ) / 1.8 + _CELL_TEMP_RISE * normalized_irradiance()
    terms = {
        "up": normalized_irradiance(),
        "east": lateral_beam * sin_degrees("sunazimuth"),
        "north": lateral_beam * cos_degrees("sunazimuth"),
        "light": output_share() / (1 - _TEMP_LOSS_COEFFICIENT * cell_temp_delta),
    }
    weight = F.when(F.col("snowdepth") > 0, _SNOW_WEIGHT).otherwise(1.0)
    product_sums = [
        F.sum(weight * F.col(a) * F.col(b)).alias(f"{a}_{b}")
        for a, b in combinations_with_replacement(sorted(terms), 2)
    ]
    array_stats = (
        sunny_hours.filter("power_kw > 0 AND power_kw <= capacity_kw")
        .filter("sunelevation > 0 AND sunazimuth IS NOT NULL")
        .withColumns(terms)
        .groupBy("array_id", "tilt_deg", "azimuth_deg")
        .agg(
            F.count("*").alias("hours"),
            F.avg(diffuse_fraction).alias("diffuse"),
            *product_sums,
        )
        .filter(F.col("hours") >= min_hours)
    )

    # A tilted panel also receives sky-diffuse and ground-reflected light, so solve for tilt in
    # horizontal / vertical = sin(tilt) / (isotropic_share + (1 - isotropic_share) * cos(tilt)).
    isotropic_share = (F.col("diffuse") + _ALBEDO) / 2
    horizontal = F.hypot("east", "north")
    vertical = F.col("up")
    sin_correction = F.try_divide(
        horizontal * isotropic_share,
        F.hypot(horizontal * (1 - isotropic_share), vertical),
    )
    tilt = F.atan2(horizontal * (1 - isotropic_share), vertical) + F.asin(
        clamp(sin_correction, 0, 1)
    )
    return array_stats.withColumns(
        _solve_least_squares(["up", "east", "north"], "light")
    ).select(
        "array_id",
        "hours",
        "tilt_deg",
        "azimuth_deg",
        clamp(F.degrees(tilt), 0, 90).alias("estimated_tilt"),
        F.pmod(F.degrees(F.atan2("east", "north")), F.lit(360)).alias(
            "estimated_azimuth"
        ),
    )


def _solve_least_squares(features: Sequence[str], target: str) -> dict[str, Column]:
    """Solve the 3x3 ridge normal equations from the sums of products using Cramer's rule."""

    def gram_entry(a: str, b: str) -> Column:
        return F.col("_".join(sorted((a, b)))) + (_RIDGE_PENALTY if a == b else 0)

    def determinant(columns: Sequence[str]) -> Column:
        a, b, c = ([gram_entry(row, column) for row in features] for column in columns)
        return sum(a[i] * (b[i - 2] * c[i - 1] - b[i - 1] * c[i - 2]) for i in range(3))

    gram_determinant = determinant(features)
    return {
        name: F.zeroifnull(
            F.try_divide(
                determinant(
                    [target if feature == name else feature for feature in features]
                ),
                gram_determinant,
            )
        )
        for name in features
    }
