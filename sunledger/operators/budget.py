"""Prioritize API calls when the budget does not cover all of them."""

from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.operators.ordered import OrderedGroups, sum_aggregate
from sunledger.operators.power import has_capacity
from sunledger.operators.requests import (
    PRICE_PER_DAY,
    billed_days,
    cost_for_days,
    filter_valid_ranges,
)
from sunledger.operators.skew import salted_join

FETCHED, DEFERRED = "fetched", "deferred"


def get_calls_with_value(requests: DataFrame, arrays: DataFrame) -> DataFrame:
    """Deduplicate requests into API calls and add their billed `days` and `served_watts`.

    The first request per location, date range and elements is kept. Open-ended and reversed ranges
    are dropped. `served_watts` is the total rated capacity at the call's location.
    """
    calls = (
        filter_valid_ranges(requests)
        .groupBy("location", "start_date", "end_date", "elements")
        .agg(
            F.min("request_id").alias("request_id"),
            F.min_by("requested_at", "request_id").alias("requested_at"),
        )
    )
    watts = (F.col("capacity_kw").cast("decimal(18,3)") * 1000).cast("bigint")
    location_capacity = (
        arrays.filter(has_capacity())
        .groupBy("location")
        .agg(F.sum(watts).alias("watts"))
    )
    request_counts = requests.groupBy("location").count()
    joined = salted_join(
        calls, location_capacity, ["location"], "left", ["request_id"], request_counts
    )
    return joined.withColumn("horizon_days", F.lit(None).cast("int")).select(
        *requests.columns,
        billed_days().alias("days"),
        F.zeroifnull("watts").alias("served_watts"),
    )


def total_cost(calls: DataFrame) -> Decimal:
    return (calls.agg(F.sum("days")).first()[0] or 0) * PRICE_PER_DAY


def allocate_budget(calls: DataFrame, budget: Decimal) -> DataFrame:
    """Add `cost`, cumulative `running_cost` and a `decision` to the materialized `calls`.

    Free calls come first, then those with the most watts per dollar; ties go to the lower id.
    Calls are fetched until one would exceed the budget; that call and all later ones are deferred.

    The running total is a distributed prefix sum, which avoids a single-partition sort. Sampled
    boundaries split the calls into ranges, and per-range totals give each range's starting offset.
    """
    queue = calls.withColumns({"queue": F.lit(0), "priority": _priority()})
    days = F.col("days").cast("bigint")
    with_prefix_sum = OrderedGroups.measure(
        queue, ["queue"], "priority"
    ).fold_earlier_rows(queue, days_before=sum_aggregate(days))
    budget_days = int((budget / PRICE_PER_DAY).to_integral_value(ROUND_FLOOR))
    running_days = F.col("days_before") + days
    return with_prefix_sum.select(
        *calls.columns,
        cost_for_days(days).alias("cost"),
        cost_for_days(running_days).alias("running_cost"),
        F.when(running_days <= budget_days, FETCHED)
        .otherwise(DEFERRED)
        .alias("decision"),
    )


def _priority() -> Column:
    """Build the sort key, splitting watts per day into integer and fraction to avoid rounding errors."""
    return F.struct(
        (F.col("days") > 0).alias("paid"),
        F.expr("if(days > 0, -(served_watts div days), 0)").alias("whole"),
        F.expr("if(days > 0, -(served_watts % days) / days, 0)").alias("fraction"),
        "request_id",
    )
