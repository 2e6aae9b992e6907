"""Data quality checks for weather history and meter readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import to_epoch_hour, hours_between
from sunledger.functions.rows import row_per_name
from sunledger.operators.history import HOUR_KEY, current_history
from sunledger.operators.ordered import OrderedGroups, sum_aggregate
from sunledger.operators.power import READING_KEY, has_capacity
from sunledger.operators.series import (
    block_window,
    find_runs,
    assign_overlapping_blocks,
)
from sunledger.sources.workspace import materialize


def split_by_ranges(
    history_hours: DataFrame, elements: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split history into valid rows and invalid rows, the latter with a `problems` array.

    A measure may be `below` or `above` its range in `elements`, and the name or
    timestamp may be `missing`. The ranges, at most one per column, are inlined as
    literals, so validation needs no join.
    """
    measures = [name for name, dtype in history_hours.dtypes if dtype == "double"]
    ranges = elements.filter(
        (F.col("kind") == "number") & F.col("element").isin(measures)
    )
    checks = {
        name: F.when(F.col(name).isNull(), "missing") for name in ("name", "datetime")
    }
    for name, low, high in ranges.select("element", "min_value", "max_value").collect():
        value = F.col(name)
        checks[name] = F.when(value < F.lit(low), "below").when(
            value > F.lit(high), "above"
        )

    def build_check_result(name: str, problem: Column) -> Column:
        value = F.col(name) if name in measures else F.lit(None).cast("double")
        return F.struct(
            F.lit(name).alias("element"), problem.alias("problem"), value.alias("value")
        )

    check_results = F.array(
        *[build_check_result(name, problem) for name, problem in checks.items()]
    )
    problems = F.filter(check_results, lambda result: result["problem"].isNotNull())
    is_valid = F.coalesce(*checks.values()).isNull()
    return history_hours.filter(is_valid), history_hours.filter(~is_valid).withColumn(
        "problems", problems
    )


def find_stuck_sensor_runs(
    history_hours: DataFrame,
    elements: Sequence[str] = ("temp", "humidity", "windspeed"),
    min_hours: int = 6,
) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours in which a measure is constant."""
    window = block_window("location")
    # Few values equal the previous or next one, so null out the rest to keep the unpivot small.
    repeated_values = {
        name: F.when(
            F.col(name).isin(F.lag(name).over(window), F.lead(name).over(window)),
            F.col(name),
        )
        for name in (elements if min_hours > 1 else ())
    }
    per_element = row_per_name("element", elements, lambda name: {"value": F.col(name)})
    values = (
        assign_overlapping_blocks(
            current_history(history_hours, elements), look_back=1, look_ahead=1
        )
        .withColumns(repeated_values)
        .filter("own")
        .select(*HOUR_KEY, "hour", "block", per_element)
    )
    runs = find_runs(
        values.filter(F.col("value").isNotNull()),
        keys=["location", "element"],
        same=["value"],
        max_step=1,
        min_hours=min_hours,
    )
    return runs.select("location", "element", "start_ts", "end_ts", "hours", "value")


def find_district_temp_outliers(
    history_hours: DataFrame,
    sites: DataFrame,
    tolerance: float = 10.0,
    min_sites: int = 3,
) -> DataFrame:
    """Find temperatures more than `tolerance` from their district's exact median for that hour.

    The median is derived from exact ranks, so no single task has to hold a large district.
    """
    group_keys = ["district", "ts"]
    temps = materialize(
        current_history(history_hours, ["temp"])
        .join(sites.select("location", "district"), "location")
        .dropna(subset=["temp", "district"])
    ).withColumn("place", F.struct("temp", "location"))
    # A district whose temperature spread is within the tolerance cannot have an outlier.
    candidate_groups = (
        temps.groupBy(*group_keys)
        .agg(
            F.count("*").alias("site_count"),
            (F.max("temp") - F.min("temp")).alias("spread"),
        )
        .filter((F.col("site_count") >= min_sites) & (F.col("spread") > tolerance))
    )
    candidates = temps.join(materialize(candidate_groups), group_keys)
    ordered_by_temp = OrderedGroups.measure(temps, group_keys, "place")
    ranked = ordered_by_temp.fold_earlier_rows(
        candidates, colder=sum_aggregate(F.lit(1))
    )
    is_median_rank = F.abs(2 * F.col("colder") + 1 - F.col("site_count")) <= 1
    medians = (
        ranked.filter(is_median_rank)
        .groupBy(*group_keys)
        .agg(F.avg("temp").alias("median_temp"))
    )
    return (
        candidates.join(materialize(medians), group_keys)
        .withColumn("difference", F.round(F.col("temp") - F.col("median_temp"), 2))
        .filter(F.abs("difference") > tolerance)
        .select(
            *HOUR_KEY, "district", "site_count", "temp", "median_temp", "difference"
        )
    )


def detect_temp_sensor_drift(
    history_hours: DataFrame,
    sites: DataFrame,
    tolerance: float = 4.0,
    min_hours: int = 6,
) -> DataFrame:
    """Find days when a site read `warm` or `cold` against its district for at least `min_hours`.

    A persistent offset indicates a sensor fault even if it is too small to flag in a single hour.
    """
    direction = F.when(F.col("difference") > 0, "warm").otherwise("cold")
    return (
        find_district_temp_outliers(history_hours, sites, tolerance)
        .groupBy("location", F.to_date("ts").alias("date"), direction.alias("side"))
        .agg(F.count("*").alias("hours"), F.avg("difference").alias("mean_offset"))
        .filter(F.col("hours") >= min_hours)
    )


def summarize_meter_quality(
    readings: DataFrame, arrays: DataFrame, late_hours: int = 24
) -> DataFrame:
    """Count duplicate, corrected and late readings, and unusable hours, for each array.

    An hour is missing if it has no reading between the array's first and last hour, empty
    if its current reading is null, and a spike if that reading exceeds a known capacity.
    """
    is_late = hours_between(F.col("ts"), F.col("received_at")) > late_hours
    hourly_stats = (
        readings.groupBy(*readings.columns)
        .count()
        .groupBy(*READING_KEY)
        .agg(
            F.sum(F.col("count") - 1).alias("copies"),
            (F.count("*") - 1).alias("corrections"),
            F.count_if(is_late).alias("late_readings"),
            F.max_by("power_kw", "reading_id").alias("power_kw"),
        )
    )
    expected_hours = to_epoch_hour(F.max("ts")) - to_epoch_hour(F.min("ts")) + 1
    return (
        hourly_stats.join(arrays.filter(has_capacity()), "array_id", "left")
        .groupBy("array_id")
        .agg(
            F.count("*").alias("hours"),
            (expected_hours - F.count("*")).alias("missing_hours"),
            F.count_if(F.col("power_kw").isNull()).alias("empty_hours"),
            F.count_if(F.col("power_kw") > F.col("capacity_kw")).alias("spike_hours"),
            *[
                F.sum(name).alias(name)
                for name in ("copies", "corrections", "late_readings")
            ],
        )
    )
