"""Drift monitoring: retrain the output model when its live error increases."""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace
from datetime import date, timedelta
from uuid import uuid4

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import is_before_day
from sunledger.models.regression import output_model_spec, predict
from sunledger.operators.forecasts import get_day_ahead_forecast
from sunledger.operators.history import HOUR_KEY
from sunledger.operators.power import READING_KEY, build_examples
from sunledger.schema import PREDICTORS
from sunledger.sources.arrow import create_small_dataframe
from sunledger.sources.tables import Tables
from sunledger.sources.versioned import VersionedTable
from sunledger.sources.workspace import Materializer, scoped_materializer


@dataclass(frozen=True)
class DriftPolicy:
    """Thresholds and window sizes for drift detection and retraining.

    A model has drifted when its recent live MAE exceeds its baseline MAE by more than the
    fraction `tolerance`. Recent MAE is measured over the last `test_days` and requires at
    least `min_examples` hourly examples. A challenger is trained on the preceding
    `training_days`.
    """

    tolerance: float = 0.25
    test_days: int = 3
    training_days: int = 30
    min_examples: int = 50


@dataclass(frozen=True)
class DriftDecision:
    """One day's evaluation metrics, the action taken and the resulting active model."""

    day: date = date.min
    batch_id: int = -1
    action: str = "waiting"
    day_examples: int = 0
    day_mae: float | None = None
    test_examples: int = 0
    live_mae: float | None = None
    challenger_mae: float | None = None
    model_version: int = 0
    usual_mae: float | None = None
    usual_examples: int = 0
    challenged_on: date | None = None
    model_folder: str | None = None

    SCHEMA = (
        "day date, batch_id bigint, action string, day_examples bigint, day_mae double, "
        "test_examples bigint, live_mae double, challenger_mae double, model_version int, "
        "usual_mae double, usual_examples bigint, challenged_on date, model_folder string"
    )


class DriftMonitor:
    """Meter reading sink that detects drift and promotes better-performing output models.

    Live error is measured on predictions from day-ahead forecasts, matching how the model is
    served. Only readings with a matching forecast advance the evaluation date. Each such day
    is scored and results in one of these actions:

    - `waiting`: too few examples for testing or training;
    - `trained`: the first model was deployed;
    - `kept`: the error is within tolerance;
    - `promoted`: drift was detected and a challenger did better on the same test set;
    - `rejected`: drift was detected but the challenger did no better;
    - `degraded`: drift was detected but the test window overlaps the last challenger's.

    The latest day may be incomplete, so the next batch re-evaluates it unless a challenger
    was tested. Readings that arrive after that count toward subsequent days. The test window
    only moves forward, so no model is ever evaluated on its training data. The decision log
    also records which model is active.
    """

    COLUMNS = ("reading_id", *READING_KEY, "power_kw")

    def __init__(
        self, tables: Tables, folder: str, policy: DriftPolicy = DriftPolicy()
    ):
        spark = tables.spark
        self.decisions = VersionedTable(spark, f"{folder}/decisions", "day", ["day"])
        self._hours = VersionedTable(
            spark, f"{folder}/readings", "ts", READING_KEY, ["reading_id"]
        )
        self._tables = tables
        self._folder = folder
        self._policy = policy
        self._models: dict[str, SQLTransformer] = {}

    def __call__(self, readings: DataFrame, batch: int) -> None:
        if self.decisions.has_applied(batch):
            return
        self._hours.add(readings.select(*self.COLUMNS))
        last_final, pending_days = self._standing()
        days = [
            day
            for day in [*pending_days, *self._hours.days_of(readings)]
            if day > last_final.day
        ]
        decisions = []
        if days:
            with scoped_materializer() as materializer:
                observed_df, live_df = self._examples(days, materializer)
                decisions = list(
                    self._decide(
                        replace(last_final, batch_id=batch), days, observed_df, live_df
                    )
                )
        log_df = create_small_dataframe(
            self._tables.spark, map(astuple, decisions), DriftDecision.SCHEMA
        )
        self.decisions.add(log_df, batch)

    def model_in_service(self) -> SQLTransformer | None:
        last_final, _ = self._standing()
        return self._model(last_final.model_folder)

    def _standing(self) -> tuple[DriftDecision, list[date]]:
        """Return the last final decision and the logged days after it (one log row per day)."""
        rows = self.decisions.read().collect() if self.decisions.exists else []
        log = [DriftDecision(*row) for row in sorted(rows)]
        final_decisions = [
            entry
            for entry in log
            if entry.challenged_on == entry.day
            or (entry.action != "waiting" and entry != log[-1])
        ]
        last_final = final_decisions[-1] if final_decisions else DriftDecision()
        return last_final, [entry.day for entry in log if entry.day > last_final.day]

    def _examples(
        self, days: list[date], materializer: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return the observed-weather and day-ahead examples needed to evaluate `days`."""
        lookback_days = self._policy.test_days + self._policy.training_days
        required_days = sorted(
            {day - timedelta(offset) for day in days for offset in range(lookback_days)}
        )
        first_day = required_days[0]
        last_day = required_days[-1]
        history_df = self._tables["history_hours"].filter(
            F.to_date("datetime").between(first_day, last_day)
        )
        forecasts_df = self._tables["forecast_hours"].filter(
            F.col("date").between(first_day, last_day)
        )
        day_ahead_df = get_day_ahead_forecast(forecasts_df, PREDICTORS).dropna(
            subset=list(PREDICTORS)
        )
        observed_df = materializer(
            build_examples(
                self._hours.read_days(required_days),
                self._tables["pv_arrays"],
                history_df,
            )
        )
        return observed_df, materializer(
            observed_df.select(*HOUR_KEY, "target").join(day_ahead_df, HOUR_KEY)
        )

    def _decide(
        self,
        decision: DriftDecision,
        days: list[date],
        observed_df: DataFrame,
        live_df: DataFrame,
    ) -> Iterator[DriftDecision]:
        """Yield a decision for each of `days` that has live examples, continuing from `decision`.

        One aggregation computes a model's error for all days, so only challengers trigger
        additional Spark jobs.
        """
        policy = self._policy
        daily_counts = dict(live_df.groupBy(F.to_date("ts")).count().collect())
        daily_errors = _sum_daily_errors(self._model(decision.model_folder), live_df)
        for day in sorted(daily_counts.keys() & days):
            test_window = [
                day - timedelta(offset) for offset in range(policy.test_days)
            ]
            test_count = sum(daily_counts.get(test_day, 0) for test_day in test_window)
            decision = replace(
                decision,
                day=day,
                action="waiting",
                day_examples=daily_counts[day],
                day_mae=_mean_error(daily_errors, [day], daily_counts[day]),
                test_examples=test_count,
                live_mae=_mean_error(daily_errors, test_window, test_count),
                challenger_mae=None,
            )
            if test_count < policy.min_examples:
                yield decision
                continue
            if (
                daily_errors
                and decision.live_mae <= (1 + policy.tolerance) * decision.usual_mae
            ):
                baseline_count = decision.usual_examples + daily_counts[day]
                baseline_mae = (
                    decision.usual_mae * decision.usual_examples + daily_errors[day]
                ) / baseline_count
                decision = replace(
                    decision,
                    action="kept",
                    usual_mae=baseline_mae,
                    usual_examples=baseline_count,
                )
            elif decision.challenged_on in test_window:
                decision = replace(decision, action="degraded")
            elif challenger := self._train_before(test_window[-1], observed_df):
                challenger_errors = _sum_daily_errors(challenger, live_df)
                mae = _mean_error(challenger_errors, test_window, test_count)
                decision = replace(
                    decision, action="rejected", challenger_mae=mae, challenged_on=day
                )
                if not daily_errors or mae < decision.live_mae:
                    decision = self._promote(challenger, decision)
                    daily_errors = challenger_errors
            yield decision

    def _train_before(self, day: date, observed_df: DataFrame) -> SQLTransformer | None:
        start_day = day - timedelta(self._policy.training_days)
        training_df = observed_df.filter(is_before_day(day) & ~is_before_day(start_day))
        has_enough_examples = training_df.count() >= self._policy.min_examples
        return output_model_spec().fit(training_df) if has_enough_examples else None

    def _promote(self, model: SQLTransformer, decision: DriftDecision) -> DriftDecision:
        version = decision.model_version + 1
        folder = f"models/{version}-{uuid4().hex}"
        model.save(f"{self._folder}/{folder}")
        self._models = {folder: model}
        # Cap the baseline: a model trained partly on pre-drift data would otherwise set it so
        # high that the model is never replaced.
        max_baseline_mae = (1 + self._policy.tolerance) * (
            decision.usual_mae or math.inf
        )
        return replace(
            decision,
            action="promoted" if decision.model_folder else "trained",
            model_version=version,
            usual_mae=min(decision.challenger_mae, max_baseline_mae),
            usual_examples=decision.test_examples,
            model_folder=folder,
        )

    def _model(self, folder: str | None) -> SQLTransformer | None:
        if folder and folder not in self._models:
            self._models = {folder: SQLTransformer.load(f"{self._folder}/{folder}")}
        return self._models.get(folder)


def _sum_daily_errors(
    model: SQLTransformer | None, live_df: DataFrame
) -> dict[date, float]:
    """Return the sum of absolute errors per day, or an empty dict if there is no model."""
    if model is None:
        return {}
    total_abs_error = F.sum(F.abs(F.col("predicted") - F.col("target")))
    return dict(
        predict(model, live_df).groupBy(F.to_date("ts")).agg(total_abs_error).collect()
    )


def _mean_error(
    daily_errors: dict[date, float], days: list[date], n_examples: int
) -> float | None:
    return (
        sum(daily_errors.get(day, 0) for day in days) / n_examples
        if daily_errors
        else None
    )
