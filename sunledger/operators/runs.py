"""Report on a fetch run using its requests and stored responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.urls import mask_api_keys, mask_api_keys_in_body
from sunledger.operators.requests import filter_valid_ranges
from sunledger.operators.timeline import (
    explode_hour_keys,
    is_good_response,
    check_raw_responses,
)


class BadResponseError(RuntimeError):
    """Raised when a run in strict mode encounters an unusable response."""


def redact_responses(checked_responses: DataFrame) -> DataFrame:
    """Make checked responses safe to store: mask API keys and keep only failed response bodies."""
    masked_body = mask_api_keys_in_body(F.col("body"))
    return checked_responses.withColumns(
        {
            "error": mask_api_keys("error"),
            "body": F.when(~is_good_response(), masked_body),
        }
    )


def get_failed_responses(redacted_responses: DataFrame) -> DataFrame:
    """Return the failed responses from `redact_responses`, with `outcome` renamed to `reason`."""
    return (
        redacted_responses.filter(~is_good_response())
        .withColumnRenamed("outcome", "reason")
        .drop("hours", "days")
    )


def build_run_report(requests: DataFrame, redacted_responses: DataFrame) -> DataFrame:
    """Report the outcome of each request's latest response. Responses must be deduplicated."""
    latest_response = F.max_by(
        F.struct("outcome", "status", "hours", "error"), "response_id"
    )
    response_stats = redacted_responses.groupBy("request_id").agg(
        F.count("*").alias("attempts"), latest_response.alias("last")
    )
    return requests.join(response_stats, "request_id", "left").select(
        "request_id",
        "location",
        F.zeroifnull("attempts").alias("attempts"),
        F.coalesce("last.outcome", F.lit("unanswered")).alias("outcome"),
        "last.status",
        F.zeroifnull("last.hours").alias("hours"),
        F.col("last.error").alias("message"),
    )


def get_pending_calls(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one request for each distinct API call that has no successful response.

    Requests are deduplicated on location, dates and elements. The result has the
    request schema, plus each call's `requests` and `attempts` counts so far.
    """
    response_stats = (
        check_raw_responses(responses)
        .select("request_id", "response_id", is_good_response().alias("good"))
        .distinct()
        .groupBy("request_id")
        .agg(F.count("*").alias("attempts"), F.count_if("good").alias("good"))
    )
    calls = (
        filter_valid_ranges(requests)
        .join(response_stats, "request_id", "left")
        .groupBy("location", "start_date", "end_date", "elements")
        .agg(
            F.min("request_id").alias("request_id"),
            F.min_by("requested_at", "request_id").alias("requested_at"),
            F.count("*").alias("requests"),
            F.zeroifnull(F.sum("attempts")).alias("attempts"),
            F.zeroifnull(F.sum("good")).alias("good"),
        )
    )
    pending = calls.filter(F.col("good") == 0).withColumn(
        "horizon_days", F.lit(None).cast("int")
    )
    return pending.select(*requests.columns, "requests", "attempts")


def compute_key_coverage(
    requests: DataFrame, responses: DataFrame, default_elements: list[str]
) -> DataFrame:
    """Count how often each requested element was present in successful responses.

    Requests without an element list fall back to `default_elements`.
    """
    # Aggregate each delivery where it is read, so deduplication shuffles counts instead of bodies.
    delivery_key = ["delivery", "response_id", "request_id"]
    key_counts = (
        explode_hour_keys(
            responses.withColumn("delivery", F.monotonically_increasing_id()),
            delivery_key,
        )
        .groupBy(*delivery_key, "key_name")
        .agg(F.count_if("has_value").alias("hours"))
        .drop("delivery")
        .distinct()
        .groupBy("request_id", "key_name")
        .agg(F.count("*").alias("responses"), F.sum("hours").alias("hours"))
    )
    requested_elements = F.array_distinct(
        F.array_compact(
            F.coalesce("elements", F.lit(default_elements).cast("array<string>"))
        )
    )
    # Every valid hour has a datetime, so that key's counts are the totals for all elements.
    is_total = F.col("key_name") == "datetime"
    is_element_key = F.col("key_name") == F.col("element")
    counted_elements = F.when(is_total, requested_elements).otherwise(
        F.array_intersect(requested_elements, F.array("key_name"))
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    missing_count = sum_if("responses", is_total) - sum_if("responses", is_element_key)
    return (
        key_counts.join(requests, "request_id")
        .withColumn("element", F.explode(counted_elements))
        .groupBy("element")
        .agg(
            sum_if("responses", is_total).alias("responses"),
            missing_count.alias("responses_without"),
            sum_if("hours", is_total).alias("hours"),
            sum_if("hours", is_element_key).alias("hours_with_value"),
        )
    )
