"""Robust regression of each array's gain, its output per unit of irradiance.

The gain g minimises the pseudo-Huber loss, the sum of sqrt(LOSS_SCALE^2 + (y - g*x)^2).
The loss is convex, so its minimum is where the gradient changes sign, and it is bracketed
by the minima of any partitioning of the data. Partitions of bounded size are solved within
tasks. That is final for arrays with one partition; for the rest, Spark narrows the bracket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger import settings
from sunledger.functions.clock import to_epoch_hour
from sunledger.operators.power import output_share, normalized_irradiance
from sunledger.sources.workspace import scoped_materializer, materialize

# Residuals well above this are penalised linearly rather than quadratically.
LOSS_SCALE = 0.05
TOLERANCE = 1e-8
# Each pass over the data splits a bracket into this many subintervals and keeps one.
NUM_SUBINTERVALS = 32


def fit_robust_gain(sunny_hours: DataFrame, min_hours: int = 10) -> DataFrame:
    """Fit the robust `gain` and least-squares `plain_gain` of each array with enough hours."""
    x, y = F.col("x"), F.col("y")
    part_id = F.floor(
        to_epoch_hour("ts") / settings.get_slice_rows(sunny_hours.sparkSession)
    )
    parts = materialize(
        sunny_hours.select(
            "array_id",
            part_id.alias("part"),
            normalized_irradiance().alias("x"),
            output_share().alias("y"),
        )
        .groupBy("array_id", "part")
        .agg(
            F.collect_list(F.struct(x, y)).alias("pairs"),
            F.count("*").alias("hours"),
            F.sum(x * y).alias("xy"),
            F.sum(x * x).alias("xx"),
        )
        .withColumn("gain", F.arrow_udf(_bisect_gains, "double")("pairs"))
    )
    brackets = (
        parts.groupBy("array_id")
        .agg(
            F.sum("hours").alias("hours"),
            F.collect_list("part").alias("parts"),
            (F.sum("xy") / F.sum("xx")).alias("plain_gain"),
            F.min("gain").alias("low"),
            (F.max("gain") - F.min("gain")).alias("width"),
        )
        .filter(F.col("hours") >= min_hours)
    )
    max_width = brackets.agg(F.max("width")).first()[0] or 0.0
    with scoped_materializer() as materializer:
        while max_width > TOLERANCE:
            max_width /= NUM_SUBINTERVALS
            brackets = (materializer if max_width > TOLERANCE else materialize)(
                _narrow_brackets(brackets, parts)
            )
    gain = F.col("low") + F.col("width") / 2
    return brackets.select("array_id", "hours", gain.alias("gain"), "plain_gain")


def _bisect_gains(parts: pa.Array) -> pa.Array:
    """Solve for the gain of every partition in a batch using vectorised bisection."""
    sizes = parts.value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    x, y = (field.to_numpy() for field in parts.flatten().flatten())
    low = np.minimum.reduceat(y / x, offsets)
    width = np.maximum.reduceat(y / x, offsets) - low
    while width.max(initial=0.0) > TOLERANCE / 10:
        width /= 2
        residual = y - np.repeat(low + width, sizes) * x
        too_low = (
            np.add.reduceat(x * residual / np.hypot(LOSS_SCALE, residual), offsets) > 0
        )
        low += width * too_low
    return pa.array(low + width / 2)


def _narrow_brackets(brackets: DataFrame, parts: DataFrame) -> DataFrame:
    """Narrow each unconverged bracket to the subinterval where the gradient changes sign."""
    step = F.col("width") / NUM_SUBINTERVALS
    residual = F.col("y") - (F.col("low") + F.col("cut") * step) * F.col("x")
    unconverged_parts = brackets.filter(F.col("width") > TOLERANCE).withColumn(
        "part", F.explode("parts")
    )
    steps_below_minimum = (
        parts.join(unconverged_parts, ["array_id", "part"])
        .select("array_id", "low", "width", F.inline("pairs"))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(NUM_SUBINTERVALS - 1))))
        .groupBy("array_id", "cut")
        .agg(
            F.sum(F.col("x") * residual / F.hypot(F.lit(LOSS_SCALE), residual)).alias(
                "pull"
            )
        )
        .groupBy("array_id")
        .agg(F.count_if(F.col("pull") > 0).alias("passed"))
    )
    new_bounds = {
        "low": F.col("low") + F.zeroifnull("passed") * step,
        "width": F.nvl2("passed", step, "width"),
    }
    return (
        brackets.join(steps_below_minimum, "array_id", "left")
        .withColumns(new_bounds)
        .drop("passed")
    )
