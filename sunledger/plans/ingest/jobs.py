"""Jobs that fetch weather API responses and flatten them into hourly records."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators import runs, timeline, widening
from sunledger.operators.budget import (
    FETCHED,
    total_cost,
    get_calls_with_value,
    allocate_budget,
)
from sunledger.operators.forecasts import stringify_list_columns
from sunledger.operators.newest import latest_per_key
from sunledger.operators.requests import SERVICE_URL, build_requests
from sunledger.schema import FORECAST_COLUMNS, PREDICTORS, get_predictors
from sunledger.sources import service
from sunledger.sources.arrow import create_small_dataframe
from sunledger.sources.filesystem import StoragePath
from sunledger.sources.recorded_days import record_days
from sunledger.sources.tables import Tables
from sunledger.sources.timeline_source import ServiceTable
from sunledger.sources.workspace import (
    materialize,
    materialized,
    resolve_output_folder,
    new_scratch_path,
    write_table,
)

# Number of days after the request date that a forecast covers.
FORECAST_HORIZON_DAYS = 14


def fetch_timelines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    key_file: str | None = None,
    service_url: str = SERVICE_URL,
    connections: int = 8,
) -> DataFrame:
    """Call the weather API once per request and store the raw responses.

    If `key_file` (a file containing the API key) is set, calls go to `service_url`.
    Otherwise, the responses recorded in the data folder are replayed. Writes
    `forecast_responses`; rerunning with the same `output` skips responses already stored.
    """
    tables = Tables(spark, data_dir)
    weather_service = _create_service(
        tables, output, key_file, service_url, connections
    )
    calls = build_requests(tables["forecast_requests"], service_url)
    path = f"{resolve_output_folder(spark, output)}/forecast_responses.parquet"
    return service.fetch_timelines(calls, weather_service, path)


def fetch_forecast_hours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    key_file: str | None = None,
    service_url: str = SERVICE_URL,
    connections: int = 8,
    strict: bool = False,
    extra_columns: bool = False,
) -> DataFrame:
    """Fetch each request's timeline and flatten it into one typed row per hour.

    Runs `fetch_timelines`, then parses the stored responses into `hours`. An invalid
    response yields no rows, or fails the job if `strict`. With `extra_columns`, keys
    outside the fixed schema are appended as columns, as in `widen_hourly_table`.
    """
    responses = fetch_timelines(
        spark, data_dir, output, key_file, service_url, connections
    )
    hours = timeline.parse_response_hours(
        responses, ["request_id", "location"], strict=strict
    )
    hours = hours.select("request_id", "pos", "location", *FORECAST_COLUMNS)
    if extra_columns:
        raw_hours = materialize(
            widening.parse_untyped_hours(responses, ["request_id"]).drop("date", "time")
        )
        key_stats = widening.discover_fields(raw_hours, known=FORECAST_COLUMNS)
        extra_fields = widening.choose_fields(key_stats, taken=hours.columns)
        hours = hours.join(
            widening.widen_hours(raw_hours, extra_fields), ["request_id", "pos"]
        )
    return stringify_list_columns(
        write_table(hours, f"{resolve_output_folder(spark, output)}/hours.parquet")
    )


def fetch_within_budget(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: Decimal | None = None,
    key_file: str | None = None,
    service_url: str = SERVICE_URL,
    connections: int = 8,
) -> DataFrame:
    """Spend the budget on the calls that serve the most PV capacity per dollar, and defer the rest.

    `budget` is in dollars and defaults to half the total cost of all calls. The API is called
    as in `fetch_timelines`. Writes `forecast_responses`, and writes the deferred calls to
    `forecast_requests` for the next run.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    weather_service = _create_service(
        tables, output, key_file, service_url, connections
    )
    requests = tables["forecast_requests"]
    with materialized(get_calls_with_value(requests, tables["pv_arrays"])) as calls:
        budget_dollars = (
            total_cost(calls) / 2 if budget is None else Decimal(str(budget))
        )
        allocation = materialize(allocate_budget(calls, budget_dollars))

    is_fetched = F.col("decision") == FETCHED
    selected_calls = build_requests(allocation.filter(is_fetched), service_url)
    responses = service.fetch_timelines(
        selected_calls, weather_service, f"{output_dir}/forecast_responses.parquet"
    )
    deferred_calls = allocation.filter(~is_fetched).select(*requests.columns)
    write_table(deferred_calls, f"{output_dir}/forecast_requests.parquet")

    latest_responses = latest_per_key(
        responses.drop("location"), ["request_id"], ["response_id"]
    )
    latest_responses = latest_responses.withColumn("decision", F.lit(FETCHED))
    return allocation.join(latest_responses, ["request_id", "decision"], "left").select(
        "request_id",
        "location",
        "start_date",
        "end_date",
        "cost",
        "served_watts",
        "running_cost",
        "decision",
        "response_id",
        "status",
    )


def fetch_selected_hours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    where: str = "true",
    elements: str = ",".join(PREDICTORS),
    first_day: date | None = None,
    last_day: date | None = None,
    key_file: str | None = None,
    service_url: str = SERVICE_URL,
    connections: int = 8,
    strict: bool = False,
) -> DataFrame:
    """Query the weather API as a table of all sites, paying only for the selected data.

    `where` is a SQL predicate on `location` and `date`, and `elements` is a comma-separated list;
    both are pushed down to the API calls. The date range defaults to the first request date
    through the forecast horizon of the last request. Without `key_file`, each day is replayed
    from its latest valid recorded response. Writes the raw `days`, including failures, and their
    `hours`. With `strict`, a failed day fails the job after `days` is written.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    weather_service = _create_service(
        tables, output, key_file, service_url, connections
    )
    if not key_file:
        responses = tables.documents("forecast_responses", "response_id")
        # Only the live API needs a concurrency limit; recorded lookups can use every core.
        num_tasks = max(connections, spark.sparkContext.defaultParallelism)
        weather_service = record_days(responses, new_scratch_path(spark)).as_service(
            num_tasks
        )
    if not (first_day and last_day):
        request_date = F.to_date("requested_at")
        bounds = (
            tables["forecast_requests"]
            .agg(F.min(request_date), F.max(request_date) + FORECAST_HORIZON_DAYS)
            .first()
        )
        first_day = first_day or bounds[0] or date.max
        last_day = last_day or bounds[1] or date.min

    element_names = list(dict.fromkeys(elements.split(",")))
    table = ServiceTable(
        weather_service,
        tables["sites"],
        first_day,
        last_day,
        element_names,
        service_url,
    )
    days = write_table(table.days(spark).filter(where), f"{output_dir}/days.parquet")
    hours = table.hours_of(days, strict).select(
        "location", "date", "pos", "ts", *element_names
    )
    return write_table(hours, f"{output_dir}/hours.parquet")


def widen_hourly_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str | None = None,
    max_columns: int = widening.MAX_COLUMNS,
) -> DataFrame:
    """Write all fetched hours with one typed column per JSON key, and return per-key statistics.

    Reads responses from `run`, the output folder of a fetch, if set. Writes `hours` and `columns`,
    which maps each column to its exact source key. Values with a type mismatch go to `quarantine`,
    as do values of keys outside the `max_columns` most frequent. The statistics cover all keys.
    """
    output_dir = resolve_output_folder(spark, output)
    responses = Tables(spark, run or data_dir).documents(
        "forecast_responses", "response_id"
    )
    with materialized(
        widening.parse_untyped_hours(responses, ["response_id", "location"])
    ) as raw_hours:
        key_stats = materialize(widening.discover_fields(raw_hours))
        fields = widening.choose_fields(
            key_stats, widening.get_key_columns(raw_hours), max_columns
        )
        hours = write_table(
            widening.widen_hours(raw_hours, fields), f"{output_dir}/hours.parquet"
        )
        write_table(
            widening.find_rejected_values(raw_hours, fields),
            f"{output_dir}/quarantine.parquet",
        )
    write_table(
        create_small_dataframe(spark, fields, widening.FIELD_SCHEMA),
        f"{output_dir}/columns.parquet",
    )
    hour_count = F.lit(hours.count()).cast("bigint").alias("hours")
    return key_stats.select(
        "key_name",
        "kind",
        hour_count,
        "value_count",
        "misfits",
        "min_number",
        "max_number",
    )


def forecast_run_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    run: str | None = None,
) -> DataFrame:
    """Report the final outcome of every request, so that no request fails silently.

    Reads responses from `run`, the output folder of a fetch, if set. Writes failed
    responses to `quarantine`, then raises if `strict` is set and there are any.
    """
    tables = Tables(spark, data_dir)
    responses = Tables(spark, run or data_dir).documents("forecast_responses")
    checked_responses = runs.redact_responses(timeline.check_raw_responses(responses))
    checked_responses = materialize(checked_responses.dropDuplicates(["response_id"]))
    path = f"{resolve_output_folder(spark, output)}/quarantine.parquet"
    quarantine = write_table(runs.get_failed_responses(checked_responses), path)
    if strict and not quarantine.isEmpty():
        raise runs.BadResponseError(
            f"{quarantine.count()} responses are bad; see {path}"
        )
    return runs.build_run_report(tables["forecast_requests"], checked_responses)


def forecast_solar_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    irradiance: bool = True,
) -> DataFrame:
    """Build hourly solar features from each location's latest valid response.

    Writes `features`. If `irradiance` is false, the API's irradiance estimate is excluded.
    """
    elements = ["source", *get_predictors(irradiance)]
    hours = timeline.get_latest_response_hours(
        Tables(spark, data_dir).documents("forecast_responses"), elements
    )
    features = hours.select("location", "pos", "response_id", "ts", *elements)
    return write_table(
        features, f"{resolve_output_folder(spark, output)}/features.parquet"
    )


def flatten_extra_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hourly fields that are not in the fixed schema, with their JSON types."""
    return timeline.extract_extra_keys(
        Tables(spark, data_dir).documents("forecast_responses")
    )


def payload_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find elements that were requested but are missing from the API responses."""
    tables = Tables(spark, data_dir)
    default_elements = [
        row.element for row in tables["weather_elements"].select("element").collect()
    ]
    responses = tables.documents("forecast_responses")
    return runs.compute_key_coverage(
        tables["forecast_requests"], responses, default_elements
    )


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days parsed from each response body, valid or not, with their hour counts."""
    responses = Tables(spark, data_dir).documents("forecast_responses")
    return timeline.summarize_days(
        timeline.decode_payloads(responses, timeline.build_hour_schema([]))
    )


def check_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each attempt as ok, empty, malformed, an HTTP error or a transport error."""
    checked_responses = timeline.check_raw_responses(
        Tables(spark, data_dir).documents("forecast_responses")
    )
    return checked_responses.select(
        "response_id", "request_id", "status", "outcome", "hours"
    ).distinct()


def flatten_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid response into timestamped hourly rows with all their fields."""
    responses = Tables(spark, data_dir).documents("forecast_responses", "response_id")
    return stringify_list_columns(
        timeline.parse_response_hours(responses, ["response_id", "location"])
    )


def _create_service(
    tables: Tables,
    output: str | None,
    key_file: str | None,
    service_url: str,
    connections: int,
) -> service.Service:
    """Return the live HTTP service if `key_file` is set, else one that replays recorded responses."""
    if key_file:
        access_key = StoragePath(tables.spark, key_file).read_text().strip()
        http_service = service.HttpService(access_key, connections)
        if not output:
            raise ValueError("Paid answers need an output folder to be kept in")
        return http_service
    if service_url != SERVICE_URL:
        raise ValueError(f"Calling {service_url} needs a key file")
    return service.RecordedService(tables["forecast_responses"])
