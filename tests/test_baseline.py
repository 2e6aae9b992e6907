"""Test the ridge regression jobs against a NumPy reference implementation."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunledger.models import baseline
from sunledger.operators import power
from sunledger.plans.learning import jobs
from sunledger.plans.power.jobs import load_power_inputs
from sunledger.schema import PREDICTORS
from sunledger.sources.tables import Tables
from tests.support import to_sorted_pandas, query, collect_dicts, collect_tuples

TEST_START = datetime(2024, 4, 10)


def close(expected):
    return pytest.approx(expected, rel=1e-9, abs=1e-10)


def fit_reference_ridge(rows, penalty=0.01, predictors=PREDICTORS):
    """Fit ridge regression by least squares, augmented with one penalty row per coefficient."""
    features = [name for name in predictors if rows[name].nunique() > 1]
    x = rows[features].to_numpy()
    y = rows["target"].to_numpy()
    penalty_rows = np.diag(np.sqrt(penalty * len(y)) * x.std(axis=0))
    y_augmented = np.append(y - y.mean(), np.zeros(len(features)))
    weights = np.linalg.lstsq(
        np.vstack([x - x.mean(axis=0), penalty_rows]), y_augmented
    )[0]
    intercept = y.mean() - x.mean(axis=0) @ weights
    return {
        "intercept": intercept,
        **dict.fromkeys(PREDICTORS, 0.0),
        **dict(zip(features, weights)),
    }


def compute_residuals(model, rows):
    predicted = model["intercept"] + sum(
        model[name] * rows[name] for name in PREDICTORS
    )
    return predicted - rows["target"]


def rmse(model, rows):
    return np.sqrt(np.mean(compute_residuals(model, rows) ** 2)) if len(rows) else None


@pytest.fixture
def examples(any_data):
    return query(any_data, "FROM labelled_hours")


def test_global_model_matches_reference_after_reload(
    spark, any_data, examples, tmp_path
):
    terms_df = jobs.power_linear_model(spark, any_data, str(tmp_path))
    assert dict(collect_tuples(terms_df, "term", "coefficient")) == close(
        fit_reference_ridge(examples)
    )
    assert set(collect_tuples(terms_df, "examples")) == {(len(examples),)}

    saved_df = spark.read.parquet(f"{tmp_path}/model.parquet")
    scored_df = baseline.score_baseline(
        power.build_examples(*load_power_inputs(Tables(spark, any_data))), saved_df
    )
    residuals = to_sorted_pandas(
        scored_df.select((F.col("predicted") - F.col("target")).alias("miss")), "miss"
    )
    assert list(residuals["miss"]) == close(
        sorted(compute_residuals(fit_reference_ridge(examples), examples))
    )


def test_fit_handles_constant_predictors_and_large_offsets(spark, fleet):
    rows = query(fleet, "FROM labelled_hours").assign(snowdepth=0.1)
    rows["temp"] += 1e7
    terms_df = baseline.fit_baseline(spark.createDataFrame(rows).repartition(7))
    coefficients = dict(collect_tuples(terms_df, "term", "coefficient"))
    assert coefficients["snowdepth"] == 0
    assert coefficients == pytest.approx(fit_reference_ridge(rows), rel=1e-6)


def test_per_array_models_match_reference(spark, any_data, examples, tmp_path):
    result = jobs.per_array_power_models(spark, any_data, str(tmp_path))
    expected = []
    for array_id, rows in examples.groupby("array_id"):
        train = rows[rows.ts < TEST_START]
        test = rows[rows.ts >= TEST_START]
        if len(train) >= 48:
            model = fit_reference_ridge(train)
            split_sizes = {
                "array_id": array_id,
                "train_examples": len(train),
                "test_examples": len(test),
            }
            expected.append(
                {
                    **split_sizes,
                    "train_rmse": rmse(model, train),
                    "test_rmse": rmse(model, test),
                    **model,
                }
            )
    saved_df = spark.read.parquet(f"{tmp_path}/models.parquet")
    assert expected
    assert collect_dicts(saved_df, "array_id") == [close(row) for row in expected]
    assert collect_tuples(result, *result.columns) == collect_tuples(
        saved_df, *result.columns
    )


def test_walk_forward_backtest_trains_only_on_earlier_days(spark, any_data, examples):
    days, expected = examples.ts.dt.date, {}
    for day, test in examples.groupby(days):
        train = examples[days < day]
        if len(train) >= 200:
            model = fit_reference_ridge(train)
            expected[day] = close(
                [
                    len(train),
                    len(test),
                    compute_residuals(model, test).abs().mean(),
                    rmse(model, test),
                ]
            )
    result = jobs.walk_forward_backtest(spark, any_data)
    assert expected
    assert {
        day: metrics for day, *metrics in collect_tuples(result, *result.columns)
    } == expected


def test_feature_ablation_matches_reference(spark, any_data, examples):
    train = examples[examples.ts < TEST_START]
    test = examples[examples.ts >= TEST_START]
    feature_groups = {
        "irradiance": ["solarradiation", "solarenergy"],
        "sun_position": ["sunazimuth", "sunelevation"],
    }
    expected = {}
    for dropped in ["none", *PREDICTORS, *feature_groups]:
        features = [
            name
            for name in PREDICTORS
            if name not in feature_groups.get(dropped, [dropped])
        ]
        model = fit_reference_ridge(train, predictors=features)
        expected[dropped] = close([rmse(model, train), rmse(model, test)])
    result = jobs.feature_ablation(spark, any_data)
    assert {dropped: metrics for dropped, *metrics in result.collect()} == expected


def test_tuning_cross_validates_by_location(
    spark, any_data, examples, tmp_path, tiny_slices
):
    folds = examples.location.map(
        {name: i % 5 for i, name in enumerate(sorted(set(examples.location)))}
    )
    expected = {}
    for exponent in range(-4, 1):
        residuals = [
            compute_residuals(
                fit_reference_ridge(examples[folds != fold], 10.0**exponent), held_out
            )
            for fold, held_out in examples.groupby(folds)
        ]
        expected[exponent] = np.sqrt(np.mean(np.concatenate(residuals) ** 2))
    best_exponent = min(expected, key=expected.get)

    scores_df = jobs.tune_power_model(spark, any_data, str(tmp_path))
    assert dict(collect_tuples(scores_df, "exponent", "cv_rmse")) == close(expected)
    assert collect_tuples(scores_df.where("is_best"), "exponent") == [(best_exponent,)]
    saved_df = spark.read.parquet(f"{tmp_path}/model.parquet")
    assert dict(collect_tuples(saved_df, "term", "coefficient")) == close(
        fit_reference_ridge(examples, 10.0**best_exponent)
    )


def test_tuning_returns_empty_results_for_single_location(spark, fleet):
    examples_df = power.build_examples(
        *load_power_inputs(Tables(spark, fleet))
    ).withColumn("location", F.lit("Only"))
    assert [result.count() for result in baseline.tune_penalty(examples_df)] == [0, 0]
