"""Jobs that plan, price and serve weather API requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import requests, runs, serving
from sunledger.operators.forecasts import stringify_list_columns
from sunledger.sources.tables import Tables
from sunledger.sources.workspace import resolve_output_folder, write_table

LAST_HISTORY_DAY = date(2024, 4, 14)


def resolve_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's optional start, horizon and end into a start and end date."""
    resolved = requests.resolve_horizon(Tables(spark, data_dir)["forecast_requests"])
    return resolved.select("request_id", "location", "start_date", "end_date")


def build_requests(
    spark: SparkSession, data_dir: str, service_url: str = requests.SERVICE_URL
) -> DataFrame:
    """Build the URL and query parameters for each request, without sending it."""
    calls = requests.build_requests(
        Tables(spark, data_dir)["forecast_requests"], service_url
    )
    return calls.drop("location")


def request_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request cost per location and month, with a running total."""
    return requests.summarize_request_cost(Tables(spark, data_dir)["forecast_requests"])


def coalesce_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping requests per location and day, and report the cost savings."""
    return requests.coalesce_requests(Tables(spark, data_dir)["forecast_requests"])


def resume_fetch_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """List the calls still pending after an interrupted fetch, so that none is paid for twice.

    Reads responses from `run`, the output folder of the interrupted fetch, if set.
    Writes the pending calls to `forecast_requests`, so `output` can be used as the
    data folder of the next fetch.
    """
    responses = Tables(spark, run or data_dir).documents("forecast_responses")
    pending_calls = runs.get_pending_calls(
        Tables(spark, data_dir)["forecast_requests"], responses
    )
    saved_calls = write_table(
        pending_calls,
        f"{resolve_output_folder(spark, output)}/forecast_requests.parquet",
    )
    return saved_calls.select(
        "request_id", "location", "start_date", "end_date", "requests", "attempts"
    )


def plan_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    through: date = LAST_HISTORY_DAY,
) -> DataFrame:
    """Find gaps in each site's history and compute the cost of the requests to backfill them.

    Writes those requests to `forecast_requests`.
    """
    tables = Tables(spark, data_dir)
    ranges = requests.find_backfill_ranges(
        tables["history_hours"], tables["sites"], through
    )
    path = f"{resolve_output_folder(spark, output)}/forecast_requests.parquet"
    return write_table(requests.ranges_to_requests(ranges), path).select(
        *ranges.columns
    )


def filter_site_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request from stored history, filtered to its location and date range."""
    tables = Tables(spark, data_dir)
    return serving.filter_site_dates(
        tables["forecast_requests"], tables["history_hours"]
    )


def select_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request's selected elements from the stored forecast as of the request time."""
    tables = Tables(spark, data_dir)
    return stringify_list_columns(
        serving.select_elements(tables["forecast_requests"], tables["forecast_hours"])
    )
