"""Date ranges, URLs and costs of weather API requests."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import truncate_to_month
from sunledger.functions.urls import encode_path_segment
from sunledger.operators.history import add_hour_key
from sunledger.schema import DEFAULT_ELEMENTS

SERVICE_URL = "https://weather.example.invalid/timeline/"

# Price in dollars per billed day (a request's end date minus its start date).
PRICE_PER_DAY = Decimal("0.0024")

# A complete day has only 23 hours when daylight saving time starts.
MIN_HOURS_PER_FULL_DAY = 23


def resolve_horizon(requests: DataFrame) -> DataFrame:
    """Default `start_date` to the request date and `end_date` to the start plus the horizon."""
    start = F.coalesce("start_date", F.to_date("requested_at"))
    end = F.coalesce("end_date", F.date_add(start, F.col("horizon_days").cast("int")))
    return requests.withColumns({"start_date": start, "end_date": end})


def filter_valid_ranges(requests: DataFrame) -> DataFrame:
    """Resolve request dates and keep requests with an end date on or after the start date."""
    return resolve_horizon(requests).filter(F.col("start_date") <= F.col("end_date"))


def billed_days() -> Column:
    """Return the end date minus the start date, or 0 for a reversed or open-ended range."""
    return F.greatest(F.datediff("end_date", "start_date"), F.lit(0))


def cost_for_days(days: Column) -> Column:
    return (days * F.lit(PRICE_PER_DAY)).cast("decimal(18,4)")


def build_requests(requests: DataFrame, service_url: str = SERVICE_URL) -> DataFrame:
    """Build each request's `url` (null if open-ended) and parameters, excluding the API key."""
    date_segments = [
        F.concat(F.lit("/"), F.col(name).cast("string"))
        for name in ("start_date", "end_date")
    ]
    url = F.concat(
        F.lit(service_url.rstrip("/") + "/"),
        encode_path_segment("location"),
        *date_segments,
    )
    elements = F.coalesce(
        F.array_join("elements", ","), F.lit(",".join(DEFAULT_ELEMENTS))
    )
    return resolve_horizon(requests).select(
        "request_id",
        "location",
        "start_date",
        "end_date",
        url.alias("url"),
        F.lit("hours").alias("include"),
        elements.alias("elements"),
    )


def summarize_request_cost(requests: DataFrame) -> DataFrame:
    """Aggregate requests, billed days and cost by location and month, with each running cost."""
    monthly_totals = (
        resolve_horizon(requests)
        .groupBy("location", truncate_to_month("requested_at").alias("month"))
        .agg(F.count("*").alias("requests"), F.sum(billed_days()).alias("billed_days"))
    )
    cumulative_days = F.sum("billed_days").over(
        Window.partitionBy("location").orderBy("month")
    )
    return monthly_totals.withColumns(
        {
            "cost": cost_for_days(F.col("billed_days")),
            "running_cost": cost_for_days(cumulative_days),
        }
    )


def coalesce_requests(requests: DataFrame) -> DataFrame:
    """Merge overlapping date ranges requested for the same location on the same day.

    Requests are pre-aggregated by start date, so each window partition holds at most
    one row per calendar date regardless of the number of requests.
    """
    group_keys = ["location", "request_day"]
    ranges_by_start = (
        filter_valid_ranges(requests)
        .groupBy(
            "location", F.to_date("requested_at").alias("request_day"), "start_date"
        )
        .agg(
            F.max("end_date").alias("end_date"),
            F.count("*").alias("requests"),
            F.sum(billed_days()).alias("own_days"),
        )
    )
    window = Window.partitionBy(*group_keys).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        ranges_by_start.withColumn(
            "opens", F.when(F.col("start_date") <= prev_max_end, 0).otherwise(1)
        )
        .withColumn("range", F.sum("opens").over(window))
        .groupBy(*group_keys, "range")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("requests").alias("requests"),
            F.sum("own_days").alias("own_days"),
        )
    )
    return merged.select(
        *group_keys,
        "start_date",
        "end_date",
        "requests",
        cost_for_days(billed_days()).alias("cost"),
        cost_for_days(F.col("own_days") - billed_days()).alias("saved"),
    )


def find_backfill_ranges(
    history_hours: DataFrame, sites: DataFrame, through: date
) -> DataFrame:
    """Find the ranges of incomplete dates between each site's first stored date and `through`.

    Missing dates are never generated: each range is the gap between two complete
    dates, so the windows hold only one row per stored date.
    """
    distinct_hours = F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(ts))")))
    daily_counts = (
        add_hour_key(history_hours)
        .groupBy("location", F.to_date("ts").alias("date"))
        .agg(distinct_hours.alias("hours"))
        .filter(F.col("date") <= through)
        .join(sites, "location", "left_semi")
    )
    is_complete = F.col("hours") >= MIN_HOURS_PER_FULL_DAY
    window = Window.partitionBy("location").orderBy("date")
    gap_start = F.max(F.when(is_complete, F.date_add("date", 1))).over(window)
    next_complete_date = F.lead("date").over(window)
    return (
        daily_counts.withColumn(
            "start_date", F.coalesce(gap_start, F.min("date").over(window))
        )
        .groupBy("location", "start_date")
        .agg(
            F.min("date").alias("date"),
            F.sum(F.when(is_complete, 0).otherwise(F.col("hours"))).alias(
                "stored_hours"
            ),
        )
        .withColumn(
            "end_date", F.coalesce(F.date_sub(next_complete_date, 1), F.lit(through))
        )
        .filter(F.col("start_date") <= F.col("end_date"))
        .select("location", "start_date", "end_date", "stored_hours")
        .withColumn("cost", cost_for_days(billed_days()))
    )


def ranges_to_requests(ranges: DataFrame) -> DataFrame:
    """Add the remaining request columns to date ranges, with a deterministic ID per range."""
    return ranges.withColumns(
        {
            "request_id": F.xxhash64("location", "start_date", "end_date"),
            "requested_at": F.localtimestamp(),
            "horizon_days": F.lit(None).cast("int"),
            "elements": F.lit(None).cast("array<string>"),
        }
    )
