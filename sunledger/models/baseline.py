"""Interpretable ridge regression baseline for solar output, with tuning and evaluation.

Examples are aggregated into moments per split, fold or calendar date, and only those
are collected to the driver. Per-array models are fitted on the executors.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import accumulate
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.measures import root_mean_square
from sunledger.models.ridge import RidgeModel
from sunledger.operators.moments import Moments, collect_moments_by, aggregate_moments
from sunledger.operators.ordered import with_count_below
from sunledger.operators.power import train_test_label
from sunledger.schema import IRRADIANCE, PREDICTORS, SUN_POSITION
from sunledger.sources.arrow import arrow_schema, create_small_dataframe
from sunledger.sources.workspace import materialize

DEFAULT_PENALTY = 0.01
VARIABLES = (*PREDICTORS, "target")

ABLATIONS = {
    "none": (),
    **{name: (name,) for name in PREDICTORS},
    "irradiance": IRRADIANCE,
    "sun_position": SUN_POSITION,
}


def fit_baseline(examples: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Fit one model on all examples and return a row per `term`, or no rows for empty input."""
    moments = collect_moments_by(examples, VARIABLES, F.lit("all")).get("all")
    return _fit_coefficient_table(examples.sparkSession, moments, penalty)


def score_baseline(df: DataFrame, coefficient_table: DataFrame) -> DataFrame:
    """Add `predicted` using the ten-row coefficient table from `fit_baseline` or `tune_penalty`."""
    weights = dict(coefficient_table.select("term", "coefficient").collect())
    predicted = _linear_prediction(
        weights["intercept"], [weights[name] for name in PREDICTORS]
    )
    return df.withColumn("predicted", predicted)


def run_ablation(
    examples: DataFrame, first_test_day: date, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute train and test RMSE with each predictor or predictor group dropped in turn."""
    split_moments = collect_moments_by(
        examples, VARIABLES, train_test_label(first_test_day)
    )
    errors = []
    for dropped, names in ABLATIONS.items():
        rmse = {}
        if "train" in split_moments:
            model = RidgeModel.fit(
                split_moments["train"],
                penalty,
                [PREDICTORS.index(name) for name in names],
            )
            rmse = {
                split: model.rmse(moments) for split, moments in split_moments.items()
            }
        errors.append((dropped, rmse.get("train"), rmse.get("test")))
    return create_small_dataframe(
        examples.sparkSession,
        errors,
        "dropped string, train_rmse double, test_rmse double",
    )


def tune_penalty(
    examples: DataFrame, exponents: Sequence[int] = range(-4, 1), folds: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Cross-validate penalties of 10**exponent on held-out locations.

    Locations are assigned to folds round-robin in name order. Returns the RMSE
    of each exponent and the best model refitted on all examples; both are empty
    with fewer than two locations.
    """
    spark = examples.sparkSession
    schema = "exponent int, cv_rmse double, is_best boolean"
    fold_moments = _compute_fold_moments(materialize(examples), folds)
    if len(fold_moments) < 2:
        return create_small_dataframe(spark, [], schema), _fit_coefficient_table(
            spark, None, DEFAULT_PENALTY
        )

    errors = {
        exponent: _cross_validate(fold_moments, 10.0**exponent)
        for exponent in exponents
    }
    best = min(errors, key=lambda exponent: (errors[exponent], -exponent))
    scores = [(exponent, error, exponent == best) for exponent, error in errors.items()]
    return create_small_dataframe(spark, scores, schema), _fit_coefficient_table(
        spark, reduce(add, fold_moments), 10.0**best
    )


def backtest_walk_forward(
    examples: DataFrame, min_examples: int = 200, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Evaluate each date with a model trained on all earlier dates, using two scans in total."""
    examples = materialize(examples.select(F.to_date("ts").alias("date"), *VARIABLES))
    daily_moments = collect_moments_by(examples, VARIABLES, F.col("date"))
    model_rows = []
    for day, train_moments in zip(
        list(daily_moments)[1:], accumulate(daily_moments.values())
    ):
        if train_moments.count >= min_examples:
            model = RidgeModel.fit(train_moments, penalty)
            model_rows.append(
                (day, train_moments.count, model.intercept, model.coefficients.tolist())
            )
    models = create_small_dataframe(
        examples.sparkSession,
        model_rows,
        "date date, train_examples bigint, intercept double, coefficients array<double>",
    )

    weights = [F.col("coefficients")[i] for i in range(len(PREDICTORS))]
    error = _linear_prediction(F.col("intercept"), weights) - F.col("target")
    return (
        examples.join(models, "date")
        .groupBy("date", "train_examples")
        .agg(
            F.count("*").alias("test_examples"),
            F.avg(F.abs(error)).alias("mae"),
            root_mean_square(error).alias("rmse"),
        )
    )


def fit_per_array(
    examples: DataFrame,
    first_test_day: date,
    min_examples: int = 48,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit each array with enough training examples; return RMSEs, `intercept` and coefficients."""
    schema = (
        "array_id bigint, train_examples bigint, test_examples bigint, train_rmse double, "
        f"test_rmse double, intercept double, {', '.join(f'{name} double' for name in PREDICTORS)}"
    )
    batch_schema = arrow_schema(schema)

    def fit_array(row: dict) -> dict:
        train = Moments.of(row["train"])
        test = Moments.of(row["test"]) if row["test"] else None
        model = RidgeModel.fit(train, penalty)
        return {
            "array_id": row["array_id"],
            "train_examples": train.count,
            "test_examples": test.count if test else 0,
            "train_rmse": model.rmse(train),
            "test_rmse": model.rmse(test) if test else None,
            **_coefficients_by_term(model),
        }

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(fit_array, batch.to_pylist())), batch_schema
            )

    split_examples = examples.withColumn("split", train_test_label(first_test_day))
    summaries = F.map_from_entries(F.collect_list(F.struct("split", "summary")))
    return (
        aggregate_moments(split_examples, VARIABLES, ["array_id", "split"])
        .groupBy("array_id")
        .agg(summaries["train"].alias("train"), summaries["test"].alias("test"))
        .filter(F.col("train")[0]["count"] >= min_examples)
        .mapInArrow(fit_batches, schema)
    )


def _compute_fold_moments(examples: DataFrame, folds: int) -> list[Moments]:
    locations = examples.select("location", F.lit(1).alias("one")).distinct()
    indexed = examples.join(
        with_count_below(locations, ["one"], "location", "one"), "location"
    )
    return list(collect_moments_by(indexed, VARIABLES, F.col("below") % folds).values())


def _cross_validate(fold_moments: list[Moments], penalty: float) -> float:
    """Return the pooled RMSE of predicting each fold with a model trained on the others."""
    squared_error = 0.0
    for held_out in fold_moments:
        train_moments = reduce(
            add, (fold for fold in fold_moments if fold is not held_out)
        )
        squared_error += held_out.count * RidgeModel.fit(train_moments, penalty).mse(
            held_out
        )
    return (squared_error / sum(fold.count for fold in fold_moments)) ** 0.5


def _coefficients_by_term(model: RidgeModel) -> dict[str, float]:
    return {
        "intercept": model.intercept,
        **dict(zip(PREDICTORS, model.coefficients.tolist())),
    }


def _fit_coefficient_table(
    spark: SparkSession, moments: Moments | None, penalty: float
) -> DataFrame:
    weights = _coefficients_by_term(RidgeModel.fit(moments, penalty)) if moments else {}
    rows = [(term, weight, moments.count) for term, weight in weights.items()]
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, examples bigint"
    )


def _linear_prediction(
    intercept: Column | float, weights: Sequence[Column | float]
) -> Column:
    return intercept + sum(
        F.col(name) * weight for name, weight in zip(PREDICTORS, weights)
    )
