"""Small helpers for numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_ten(value: Column) -> Column:
    """Round down to a multiple of 10, so -3 becomes -10."""
    return (F.floor(value / 10) * 10).try_cast("int")


def bin_percentage(percent: Column) -> Column:
    """Assign a percentage to one of ten equal-width bins, with 100 in bin 90."""
    return F.least(floor_to_ten(percent), F.lit(90))


def root_mean_square(value: Column) -> Column:
    return F.sqrt(F.avg(value * value))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to `[low, high]`. Null becomes the lower bound."""
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))
