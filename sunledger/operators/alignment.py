"""Detect and correct time offsets and temperature unit mismatches between history and forecasts.

The offset is estimated from solar radiation, which is independent of the unit system and changes
quickly twice a day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import to_epoch_hour
from sunledger.operators.newest import top_n_per_key
from sunledger.operators.skew import salted_join

COMPARED_COLUMNS = ("temp", "solarradiation")
MAX_SHIFT = 12
MIN_PAIRS = 24

# Means closer than this are treated as equal, so summation order cannot affect the result.
_TOLERANCE = 1e-6


def find_offsets(
    history: DataFrame,
    forecast: DataFrame,
    max_shift: int = MAX_SHIFT,
    min_pairs: int = MIN_PAIRS,
) -> DataFrame:
    """Find the `shift_hours` to add to history timestamps and the `unit` of `temp`, per location.

    Both inputs must be unique on `location` and `ts`. Among shifts with at least `min_pairs`
    complete `pairs` of hours, the lowest mean `radiation_gap` is selected; ties go to the shift
    nearest zero, then the lower one. The unit is `C` if converting lowers the mean `temp_gap`.
    """
    gap = F.col("radiation_gap")
    shift = F.col("shift_hours")
    candidates = _mean_differences_by_shift(history, forecast, max_shift).filter(
        F.col("pairs") >= min_pairs
    )
    min_gap = F.min(gap).over(Window.partitionBy("location"))
    candidates = candidates.withColumn("worse", gap - min_gap >= _TOLERANCE)
    is_celsius = F.col("gap_as_is") - F.col("gap_converted") >= _TOLERANCE
    return top_n_per_key(
        candidates, ["location"], ["worse", F.abs(shift), shift], 1
    ).select(
        "location",
        shift,
        "pairs",
        gap,
        F.when(is_celsius, "C").otherwise("F").alias("unit"),
        F.least("gap_as_is", "gap_converted").alias("temp_gap"),
    )


def apply_offsets(history: DataFrame, offsets: DataFrame) -> DataFrame:
    """Align `history` to forecast time and convert `temp` to °F. Unmatched locations are unchanged."""
    misaligned = offsets["location", "shift_hours", "unit"].filter(
        "shift_hours != 0 OR unit = 'C'"
    )
    corrections = {
        "ts": F.timestamp_add("HOUR", F.zeroifnull("shift_hours"), "ts"),
        "temp": F.when(F.col("unit") == "C", _to_fahrenheit(F.col("temp"))).otherwise(
            F.col("temp")
        ),
    }
    joined = salted_join(history, misaligned, ["location"], "left", spread_by=["ts"])
    return joined.withColumns(corrections).select(*history.columns)


def join_lagged_pairs(
    history: DataFrame, forecast: DataFrame, columns: Sequence[str], max_shift: int
) -> DataFrame:
    """Pair each history hour (`seen`) with the forecast hours (`told`) within `max_shift` hours.

    `shift_hours` is forecast time minus history time. One binned range join covers all lags, using
    time bins as wide as the lag range. Each forecast hour is replicated to the (at most two) bins
    it can match, so no (`location`, `band`) join key holds more than a day or two of rows. Rows
    with a null in any of `columns` are dropped.
    """
    bin_width, hour = 2 * max_shift + 1, F.col("hour")

    def prepare_join_side(df: DataFrame, alias: str, bin_id: Column) -> DataFrame:
        complete_rows = df.dropna(subset=list(columns)).withColumn(
            "hour", to_epoch_hour("ts")
        )
        values = F.struct(hour, "ts", *columns).alias(alias)
        return complete_rows.select("location", bin_id.alias("band"), values)

    candidate_bins = F.sequence(
        F.floor((hour - max_shift) / bin_width), F.floor((hour + max_shift) / bin_width)
    )
    return (
        prepare_join_side(history, "seen", F.floor(hour / bin_width))
        .join(
            prepare_join_side(forecast, "told", F.explode(candidate_bins)),
            ["location", "band"],
        )
        .withColumn(
            "shift_hours", (F.col("told.hour") - F.col("seen.hour")).cast("int")
        )
        .filter(F.abs("shift_hours") <= max_shift)
    )


def _to_fahrenheit(celsius: Column) -> Column:
    return celsius * 9 / 5 + 32


def _mean_differences_by_shift(
    history: DataFrame, forecast: DataFrame, max_shift: int
) -> DataFrame:
    """Compute mean absolute radiation and temperature differences per location and lag."""
    observed, predicted = F.col("seen"), F.col("told")
    return (
        join_lagged_pairs(history, forecast, COMPARED_COLUMNS, max_shift)
        .groupBy("location", "shift_hours")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.abs(observed.solarradiation - predicted.solarradiation)).alias(
                "radiation_gap"
            ),
            F.avg(F.abs(observed.temp - predicted.temp)).alias("gap_as_is"),
            F.avg(F.abs(_to_fahrenheit(observed.temp) - predicted.temp)).alias(
                "gap_converted"
            ),
        )
    )
