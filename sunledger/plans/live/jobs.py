"""Jobs that read a table as a stream and incrementally update output tables.

Each job processes the data available so far and returns its output table. Rerunning
with the same `output` resumes from the checkpoint. If `every` is set to a trigger
interval such as "5 minutes", the job runs continuously instead.
"""

from datetime import date

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from sunledger.models.regression import output_model_spec
from sunledger.plans.learning.jobs import load_examples_before
from sunledger.plans.power.jobs import FIRST_TEST_DAY
from sunledger.sources.tables import Tables
from sunledger.sources.versions import write_once
from sunledger.sources.workspace import resolve_output_folder
from sunledger.streaming.drift import DriftPolicy, DriftMonitor
from sunledger.streaming.energy import DailyEnergy
from sunledger.streaming.feed import StreamFeed
from sunledger.streaming.forecasts import (
    ForecastFreshness,
    PowerForecast,
    SolarOutlook,
    ForecastVerification,
)
from sunledger.streaming.responses import ResponseIngest, ServiceHealth
from sunledger.streaming.spend import DailySpend


def stream_daily_spend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track fleet-wide weather API cost in `daily_spend`, to help detect runaway clients."""
    feed = _create_feed(spark, data_dir, output, every)
    sink = DailySpend(spark, feed.home)
    feed.run(sink.totals(feed.stream("forecast_requests")), sink)
    return sink.days.read()


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flatten incoming responses, appending each hourly record to `hours` exactly once.

    Invalid responses are written to `quarantine`.
    """
    feed = _create_feed(spark, data_dir, output, every)
    sink = ResponseIngest(spark, feed.home)
    feed.run(feed.stream("forecast_responses"), sink)
    return sink.hours.read()


def stream_service_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor API failures and latency over sliding six-hour `windows`."""
    feed = _create_feed(spark, data_dir, output, every)
    sink = ServiceHealth(spark, feed.home)
    feed.run(feed.stream("forecast_responses", *sink.COLUMNS), sink)
    return sink.report()


def stream_daily_solar_outlook(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each location's latest and previous daily solar forecast in `outlook`."""
    feed = _create_feed(spark, data_dir, output, every)
    sink = SolarOutlook(spark, feed.home)
    feed.run(feed.stream("forecast_hours", *sink.COLUMNS), sink)
    return sink.outlook.read()


def stream_forecast_freshness(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each location's fresh-forecast intervals in `spells`, and how long it was stale."""
    feed = _create_feed(spark, data_dir, output, every)
    sink = ForecastFreshness(spark, feed.home)
    feed.run(feed.stream("forecast_hours", *sink.COLUMNS), sink)
    return sink.spells.read().drop("followed_on")


def stream_forecast_verification(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join day-ahead forecasts to observations in `matches` as either arrives or is corrected."""
    feed = _create_feed(spark, data_dir, output, every)
    sink = ForecastVerification(spark, feed.home)
    forecasts = feed.stream("forecast_hours", *sink.FORECAST_COLUMNS)
    history = feed.stream("history_hours", *sink.HISTORY_COLUMNS)
    feed.run(sink.both_sides(forecasts, history), sink)
    return sink.matches.read()


def stream_daily_energy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate each array's `daily_energy`, handling late, duplicate and corrected readings."""
    feed = _create_feed(spark, data_dir, output, every)
    sink = DailyEnergy(feed.tables["pv_arrays"], feed.home)
    feed.run(feed.stream("power_readings", *sink.COLUMNS), sink)
    return sink.days.read()


def stream_power_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    model: str | None = None,
    train_before: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Score incoming forecasts and upsert the latest `predictions` per location and hour.

    `model` is the path of a saved output model. If omitted, the first run
    trains a model on the hours before `train_before` and saves it.
    """
    feed = _create_feed(spark, data_dir, output, every)

    def train_and_save(path: str) -> None:
        output_model_spec().fit(load_examples_before(feed.tables, train_before)).save(
            path
        )

    loaded_model = SQLTransformer.load(
        model or write_once(spark, f"{feed.home}/model", train_and_save)
    )
    sink = PowerForecast(spark, feed.home, loaded_model)
    feed.run(feed.stream("forecast_hours", *sink.COLUMNS), sink)
    return sink.predictions.read().drop("issued_at", "pos")


def stream_retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    tolerance: float = DriftPolicy.tolerance,
    test_days: int = DriftPolicy.test_days,
    training_days: int = DriftPolicy.training_days,
) -> DataFrame:
    """Monitor prediction error, retrain on drift, and promote the new model only if it is better.

    Writes `models` and the `decisions` log (one row per day of readings), and returns the log.
    Error is measured on the last `test_days`; a new model trains on the preceding `training_days`.
    """
    feed = _create_feed(spark, data_dir, output, every)
    monitor = DriftMonitor(
        feed.tables, feed.home, DriftPolicy(tolerance, test_days, training_days)
    )
    feed.run(feed.stream("power_readings", *monitor.COLUMNS), monitor)
    return monitor.decisions.read().drop(
        "usual_examples", "challenged_on", "model_folder"
    )


def _create_feed(
    spark: SparkSession, data_dir: str, output: str | None, every: str | None
) -> StreamFeed:
    return StreamFeed(
        Tables(spark, data_dir), resolve_output_folder(spark, output), every=every
    )
