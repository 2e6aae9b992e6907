"""Tests for model holdout accuracy and the absence of data leakage from the test period."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer

from sunledger.models.regression import predict
from sunledger.operators import power
from sunledger.plans.learning import jobs
from sunledger.plans.live.jobs import stream_power_forecast
from sunledger.plans.power.jobs import load_power_inputs
from sunledger.schema import PREDICTORS
from sunledger.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    copy_with_replacements,
    to_sorted_pandas,
    query,
    collect_tuples,
)

TEST_START = datetime(2024, 4, 10)
READING_KEY = ["array_id", "ts"]


@pytest.fixture(scope="module")
def split(fleet):
    rows = query(fleet, "FROM labelled_hours").sort_values(READING_KEY)
    return rows[rows.ts < TEST_START], rows[rows.ts >= TEST_START].reset_index(
        drop=True
    )


@pytest.fixture(scope="module")
def other_later_power(fleet, tmp_path_factory):
    perturbed_expr = "if(ts >= '2024-04-10', 3 - power_kw, power_kw) AS power_kw"
    readings_sql = f"SELECT * REPLACE ({perturbed_expr}) FROM power_readings"
    return copy_with_replacements(
        fleet, tmp_path_factory.mktemp("power"), power_readings=readings_sql
    )


@pytest.fixture(scope="module")
def other_later_weather(other_later_power, tmp_path_factory):
    perturbed_expr = "if(datetime >= '2024-04-10', 900 - solarradiation, solarradiation) AS solarradiation"
    history_sql = f"SELECT * REPLACE ({perturbed_expr}) FROM history_hours"
    return copy_with_replacements(
        other_later_power, tmp_path_factory.mktemp("weather"), history_hours=history_sql
    )


def relative_error(predicted, actual, baseline):
    return (predicted - actual).abs().mean() / (baseline - actual).abs().mean()


def assert_valid_predictions(rows):
    """Assert that predictions are null if a predictor is missing, 0 at night, and otherwise in [0, 1]."""
    has_predictors = rows[list(PREDICTORS)].notna().all(axis=1)
    assert (rows.predicted.notna() == has_predictors).all()
    assert (rows.predicted[has_predictors & (rows.sunelevation <= 0)] == 0).all()
    assert rows.predicted[has_predictors].between(0, 1).all()


def test_holdout_beats_mean_baseline_and_saved_model_reproduces_predictions(
    spark, fleet, split, tmp_path
):
    train, test = split
    result = jobs.power_model_holdout(spark, fleet, str(tmp_path))
    rows = to_sorted_pandas(result, *READING_KEY)
    assert rows[[*READING_KEY, "target"]].equals(test[[*READING_KEY, "target"]])
    assert rows.predicted.between(0, 1).all()
    error = relative_error(rows.predicted, rows.target, train.target.mean())
    assert error < 0.35

    report = dict(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/report.parquet"), "predictor", "mae"
        )
    )
    assert report["model"] / report["training_mean"] == pytest.approx(error)
    holdout_df = power.build_examples(*load_power_inputs(Tables(spark, fleet))).join(
        result, READING_KEY, "left_semi"
    )
    reproduced_df = predict(SQLTransformer.load(f"{tmp_path}/model"), holdout_df)
    assert_same_rows(reproduced_df.select(*result.columns).toArrow(), result.toArrow())


def test_model_without_irradiance_ignores_irradiance_columns(
    spark, fleet, split, tmp_path
):
    result = jobs.power_model_without_irradiance(spark, fleet)
    rows = to_sorted_pandas(result)
    assert relative_error(rows.predicted, rows.target, split[0].target.mean()) < 0.35

    perturbed_exprs = "NULL::DOUBLE AS solarradiation, -solarenergy AS solarenergy, 2 * uvindex AS uvindex"
    perturbed_dir = copy_with_replacements(
        fleet,
        tmp_path,
        history_hours=f"SELECT * REPLACE ({perturbed_exprs}) FROM history_hours",
    )
    assert_same_rows(
        jobs.power_model_without_irradiance(spark, perturbed_dir).toArrow(),
        result.toArrow(),
    )


def test_prediction_intervals_are_calibrated_and_sharp(spark, fleet, split):
    train, test = split
    rows = to_sorted_pandas(jobs.power_prediction_intervals(spark, fleet))
    assert len(rows) == len(test)
    assert (rows.p10.between(0, rows.p50) & (rows.p50 <= rows.p90)).all()
    assert 0.7 < rows.target.between(rows.p10, rows.p90).mean() < 0.9

    def pinball_loss(predictions):
        residuals = [
            (q, rows.target - predicted)
            for q, predicted in zip([0.1, 0.5, 0.9], predictions)
        ]
        return sum(
            np.maximum(q * residual, (q - 1) * residual).mean()
            for q, residual in residuals
        )

    assert pinball_loss([rows.p10, rows.p50, rows.p90]) < 0.45 * pinball_loss(
        train.target.quantile([0.1, 0.5, 0.9])
    )


def test_day_ahead_power_covers_every_array_and_hour(
    spark, any_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("sunledger.models.output.ARRAYS_PER_GROUP", 1)
    rows = to_sorted_pandas(
        jobs.day_ahead_power_forecast(spark, any_data, str(tmp_path), date(2024, 4, 9))
    )
    expected = query(
        any_data,
        """FROM day_ahead_rows JOIN pv_arrays USING (location)
        WHERE date >= '2024-04-09' AND capacity_kw > 0""",
    )
    joined = rows.merge(
        expected, on=[*READING_KEY, "snapshot_id"], validate="one_to_one"
    )
    assert len(joined) == len(rows) == len(expected) > 0
    assert_valid_predictions(
        joined.assign(predicted=joined.predicted_kw / joined.capacity_kw)
    )

    daily = to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/daily_energy.parquet"), "array_id", "date"
    )
    totals = rows.groupby(["array_id", rows.ts.dt.date]).predicted_kw.sum()
    assert list(daily.predicted_kwh.fillna(0)) == pytest.approx(list(totals))


def test_day_ahead_power_beats_mean_baseline(spark, fleet, split):
    train, test = split
    rows = to_sorted_pandas(jobs.day_ahead_power_forecast(spark, fleet)).dropna()
    rows = rows.merge(test, on=READING_KEY).merge(
        query(fleet, "FROM pv_arrays"), on="array_id"
    )
    error = relative_error(
        rows.predicted_kw / rows.capacity_kw, rows.target, train.target.mean()
    )
    assert error < 0.5


def test_daily_energy_error_sums_hours_with_prediction_and_reading(
    spark, fleet, tmp_path
):
    daily = to_sorted_pandas(
        jobs.day_ahead_energy_error(spark, fleet, str(tmp_path)), "array_id", "date"
    )
    hourly = to_sorted_pandas(spark.read.parquet(f"{tmp_path}/hourly_power.parquet"))
    joined = hourly.merge(
        query(fleet, "FROM current_readings"), on=READING_KEY
    ).dropna()
    grouped_errors = (joined.predicted_kw - joined.power_kw).groupby(
        [joined.array_id, joined.ts.dt.date]
    )
    assert list(daily.hours) == list(grouped_errors.size())
    assert list(daily.error_kwh) == pytest.approx(list(grouped_errors.sum()))
    assert abs(daily.error_kwh.sum()) < 0.2 * daily.metered_kwh.sum()
    capacity = daily.array_id.map(
        query(fleet, "FROM pv_arrays").set_index("array_id").capacity_kw
    )
    assert (
        abs((daily.error_kwh / capacity).sum())
        < 0.05 * (daily.metered_kwh / capacity).sum()
    )


@pytest.mark.parametrize("table", ["history_hours", "forecast_hours"])
def test_day_ahead_power_requires_all_predictor_columns(spark, odd, tmp_path, table):
    incomplete_dir = copy_with_replacements(
        odd, tmp_path, **{table: f"SELECT * EXCLUDE (snowdepth) FROM {table}"}
    )
    with pytest.raises(ValueError, match=f"{table} lacks snowdepth"):
        jobs.day_ahead_power_forecast(spark, incomplete_dir)


def test_day_ahead_power_falls_back_to_heuristic_without_readings(
    spark, fleet, tmp_path
):
    no_readings_dir = copy_with_replacements(
        fleet, tmp_path, power_readings="FROM power_readings LIMIT 0"
    )
    rows = to_sorted_pandas(jobs.day_ahead_power_forecast(spark, no_readings_dir))
    assert rows.predicted_kw.min() == 0 < rows.predicted_kw.max()


def test_streaming_predictions_use_latest_forecast(spark, fleet, split):
    train, test = split
    rows = to_sorted_pandas(stream_power_forecast(spark, fleet))
    expected = query(
        fleet,
        """FROM forecast_rows QUALIFY row_number() OVER (
            PARTITION BY location, ts ORDER BY issued_at DESC, snapshot_id DESC, pos DESC) = 1""",
    )
    joined = rows.merge(
        expected, on=["location", "ts", "snapshot_id"], validate="one_to_one"
    )
    assert len(joined) == len(rows) == len(expected)
    assert_valid_predictions(joined)
    holdout = rows.dropna().merge(test, on=["location", "ts"])
    assert relative_error(holdout.predicted, holdout.target, train.target.mean()) < 0.5


def test_corrected_radiation_beats_raw_forecast(spark, fleet):
    rows = to_sorted_pandas(
        jobs.correct_radiation_forecast(spark, fleet), "snapshot_id", "pos"
    )
    expected = query(
        fleet,
        """SELECT snapshot_id, pos, f.solarradiation AS raw_radiation,
            h.solarradiation AS observed_radiation
        FROM forecast_rows f LEFT JOIN current_history h USING (location, ts)
        WHERE f.source = 'fcst' AND f.sunelevation > 0 AND f.solarradiation IS NOT NULL
            AND issued_at >= '2024-04-10'
        ORDER BY snapshot_id, pos""",
    )
    assert rows[expected.columns].equals(expected)
    assert (rows.corrected_radiation >= 0).all()
    error = relative_error(
        rows.corrected_radiation, rows.observed_radiation, rows.raw_radiation
    )
    assert error < 0.7


def test_missing_radiation_is_estimated(spark, fleet):
    rows = to_sorted_pandas(
        jobs.estimate_missing_radiation(spark, fleet), "location", "ts"
    )
    examples = query(
        fleet,
        """SELECT location, ts, solarradiation FROM current_history
        WHERE sunelevation > 0 AND cloudcover IS NOT NULL ORDER BY location, ts""",
    )
    is_train = examples.solarradiation.notna() & (examples.ts < TEST_START)
    assert rows[examples.columns].equals(examples[~is_train].reset_index(drop=True))
    assert rows.estimate.between(0, 1500).all()
    error = relative_error(
        rows.estimate, rows.solarradiation, examples.solarradiation[is_train].mean()
    )
    assert error < 0.1


@pytest.mark.parametrize(
    "job",
    [
        jobs.power_model_holdout,
        jobs.power_model_without_irradiance,
        jobs.power_prediction_intervals,
    ],
)
def test_holdout_targets_do_not_leak_into_predictions(
    spark, fleet, other_later_power, job
):
    results = [
        job(spark, data_dir).drop("target").toArrow()
        for data_dir in (fleet, other_later_power)
    ]
    assert_same_rows(*results)


@pytest.mark.parametrize(
    "job",
    [
        jobs.day_ahead_power_forecast,
        jobs.correct_radiation_forecast,
        jobs.estimate_missing_radiation,
    ],
)
def test_holdout_history_does_not_leak_into_predictions(
    spark, fleet, other_later_weather, job
):
    results = [job(spark, data_dir) for data_dir in (fleet, other_later_weather)]
    assert_same_rows(
        *[df.drop("observed_radiation", "solarradiation").toArrow() for df in results]
    )


@pytest.mark.parametrize(
    "job, column, highest",
    [
        (jobs.power_model_holdout, "predicted", 1),
        (jobs.power_model_without_irradiance, "predicted", 1),
        (jobs.correct_radiation_forecast, "corrected_radiation", 1500),
        (jobs.estimate_missing_radiation, "estimate", 1500),
    ],
)
def test_predictions_stay_in_range_for_invalid_inputs(spark, odd, job, column, highest):
    predictions = to_sorted_pandas(job(spark, odd))[column]
    assert len(predictions) > 0
    assert predictions.between(0, highest).all()
