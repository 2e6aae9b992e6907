"""End-to-end job that predicts power from raw exports, meter readings and forecast requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sunledger.functions.clock import is_before_day
from sunledger.models.output import (
    predict_array_power,
    calibrate_arrays,
    aggregate_daily_forecast,
)
from sunledger.models.patchy import FallbackModel, get_available_predictors
from sunledger.operators import power, timeline
from sunledger.operators.history import HOUR_KEY, get_latest_lines
from sunledger.operators.newest import latest_per_key
from sunledger.operators.requests import SERVICE_URL
from sunledger.plans.ingest.jobs import fetch_timelines, forecast_run_report
from sunledger.plans.power.jobs import FIRST_TEST_DAY
from sunledger.schema import PREDICTORS
from sunledger.sources import history_csv
from sunledger.sources.arrow import create_small_dataframe
from sunledger.sources.tables import Tables
from sunledger.sources.workspace import (
    Materializer,
    scoped_materializer,
    resolve_output_folder,
    write_table,
)


def raw_sources_to_power_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    history_folder: str | None = None,
    first_day: date = FIRST_TEST_DAY,
    key_file: str | None = None,
    service_url: str = SERVICE_URL,
    connections: int = 8,
) -> DataFrame:
    """Fetch all requests, train a model on raw CSV exports and meter readings, and predict power.

    The model is trained on hours before `first_day` and predicts fetched hours from then on, using
    the latest request for each hour. Exports are read from `history_folder` if given, otherwise
    from `history_files`; the service is called as in `fetch_timelines`.

    Writes `hourly_power`, `daily_energy`, the raw `forecast_responses`, and which `predictors`
    are available in both sources. Invalid input does not fail the job: CSV lines go to
    `rejected_lines`, responses to `quarantine`, and `run_report` records each request's outcome.
    """
    if key_file and not output:
        raise ValueError("Paid answers need an output folder to be kept in")
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    readings = tables["power_readings"]
    arrays = tables["pv_arrays"]
    responses = fetch_timelines(
        spark, data_dir, output_dir, key_file, service_url, connections
    )
    report = forecast_run_report(spark, data_dir, output_dir, run=output_dir)
    write_table(report, f"{output_dir}/run_report.parquet")

    is_training = is_before_day(first_day)
    with scoped_materializer() as materializer:
        history = materializer(
            _load_exported_hours(
                tables, history_folder, output_dir, materializer
            ).filter(is_training)
        )
        forecast = materializer(_parse_fetched_hours(responses).filter(~is_training))

        available_predictors = get_available_predictors(history, forecast)
        predictor_usage = [(name, name in available_predictors) for name in PREDICTORS]
        predictors = create_small_dataframe(
            spark, predictor_usage, "predictor string, used boolean"
        )
        write_table(predictors, f"{output_dir}/predictors.parquet")
        examples = materializer(
            _examples(readings.filter(is_training), arrays, history)
        )
        model = FallbackModel.fit(examples, available_predictors)
        calibrated_arrays = materializer(
            calibrate_arrays(arrays, examples, model.predict(history))
        )

        actuals = power.get_current_readings(readings.filter(~is_training)).drop(
            "reading_id"
        )
        predictions = predict_array_power(
            model.predict(forecast), calibrated_arrays, origin="request_id"
        )
        hourly = predictions.join(actuals, power.READING_KEY, "left")
        hourly = hourly.withColumnRenamed("power_kw", "actual_kw")
        hourly = write_table(hourly, f"{output_dir}/hourly_power.parquet")
    write_table(aggregate_daily_forecast(hourly), f"{output_dir}/daily_energy.parquet")
    return hourly


def _load_exported_hours(
    tables: Tables, exports_dir: str | None, output_dir: str, materializer: Materializer
) -> DataFrame:
    files = tables.opened_files("history_files", exports_dir, output_dir)
    lines = history_csv.sort_lines(materializer(history_csv.parse_lines(files)))
    write_table(lines.rejected, f"{output_dir}/rejected_lines.parquet")
    return get_latest_lines(lines.accepted).select(*HOUR_KEY, *PREDICTORS)


def _parse_fetched_hours(responses: DataFrame) -> DataFrame:
    hour_schema = timeline.build_hour_schema(PREDICTORS)
    hours = timeline.parse_response_hours(
        responses, ["request_id", "location"], hour_schema
    )
    latest = latest_per_key(hours.dropna(subset="ts"), HOUR_KEY, ["request_id", "pos"])
    return latest.select(*HOUR_KEY, "request_id", *PREDICTORS)


def _examples(readings: DataFrame, arrays: DataFrame, history: DataFrame) -> DataFrame:
    hours = power.get_rated_readings(readings, arrays).join(history, HOUR_KEY)
    return hours.select(
        "array_id", *HOUR_KEY, power.output_share().alias("target"), *PREDICTORS
    )
