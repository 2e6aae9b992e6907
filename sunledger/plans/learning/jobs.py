"""Jobs for model training, evaluation and inference.

Models are trained on the hours before `first_test_day` and evaluated on the rest.
"""

from datetime import date

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.clock import is_before_day
from sunledger.models import baseline, radiation
from sunledger.models.nowcast import nowcast_power
from sunledger.models.output import (
    predict_array_power,
    calibrate_arrays,
    compute_daily_energy_error,
    aggregate_daily_forecast,
    build_holdout_report,
    add_prediction_intervals,
)
from sunledger.models.regression import output_model_spec, predict, split_train_test
from sunledger.operators import power
from sunledger.operators.forecasts import get_day_ahead_forecast
from sunledger.plans.power.jobs import FIRST_TEST_DAY, load_power_inputs
from sunledger.schema import PREDICTORS, get_predictors
from sunledger.sources.tables import Tables
from sunledger.sources.workspace import materialize, resolve_output_folder, write_table

_KEY_AND_LABEL_COLUMNS = [*power.READING_KEY, "target"]


def load_examples_before(tables: Tables, cutoff_date: date) -> DataFrame:
    """Materialize the training examples before `cutoff_date`, without reading later data."""
    readings, arrays, history = load_power_inputs(tables)
    readings = readings.filter(is_before_day(cutoff_date))
    history = history.filter(is_before_day(cutoff_date, "datetime"))
    return materialize(power.build_examples(readings, arrays, history))


def power_linear_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    penalty: float = baseline.DEFAULT_PENALTY,
) -> DataFrame:
    """Fit an interpretable ridge baseline for solar output. Writes `model` for `score_baseline`."""
    coefficients = baseline.fit_baseline(_examples(spark, data_dir), penalty)
    return write_table(
        coefficients, f"{resolve_output_folder(spark, output)}/model.parquet"
    )


def per_array_power_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Fit and evaluate one ridge model per array. Writes `models`, including the coefficients."""
    models = baseline.fit_per_array(_examples(spark, data_dir), first_test_day)
    saved_models = write_table(
        models, f"{resolve_output_folder(spark, output)}/models.parquet"
    )
    return saved_models.drop("intercept", *PREDICTORS)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ridge baseline, retraining for each test day on earlier data only."""
    return baseline.backtest_walk_forward(_examples(spark, data_dir))


def feature_ablation(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Measure each predictor's importance by refitting the ridge baseline without it."""
    return baseline.run_ablation(_examples(spark, data_dir), first_test_day)


def tune_power_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the ridge penalty by cross-validation on held-out locations. Writes the best `model`."""
    scores, coefficients = baseline.tune_penalty(_examples(spark, data_dir))
    write_table(coefficients, f"{resolve_output_folder(spark, output)}/model.parquet")
    return scores


def power_model_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train the solar output model and evaluate it on a holdout of the most recent days.

    Writes the `model`, including its feature preprocessing, and a `report` comparing
    its test error with a baseline that always predicts the mean.
    """
    output_dir = resolve_output_folder(spark, output)
    train_df, test_df = _split_by_date(_examples(spark, data_dir), first_test_day)
    model = output_model_spec().fit(train_df)
    model.save(f"{output_dir}/model")
    predictions = predict(model, test_df).select(*_KEY_AND_LABEL_COLUMNS, "predicted")
    write_table(
        build_holdout_report(predictions, train_df), f"{output_dir}/report.parquet"
    )
    return predictions


def power_model_without_irradiance(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict output from basic weather and sun position features, without the API's irradiance."""
    train_df, test_df = _split_by_date(
        _examples(spark, data_dir, irradiance=False), first_test_day
    )
    model = output_model_spec(irradiance=False).fit(train_df)
    return predict(model, test_df).select(*_KEY_AND_LABEL_COLUMNS, "predicted")


def power_prediction_intervals(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict lower, central and upper output for each test hour, for planning under uncertainty."""
    train_df, test_df = _split_by_date(_examples(spark, data_dir), first_test_day)
    intervals = add_prediction_intervals(
        output_model_spec().fit(train_df), train_df, test_df
    )
    return intervals.drop("location", *PREDICTORS)


def day_ahead_power_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Predict each array's hourly power from `first_day` on, using day-ahead weather forecasts.

    Writes the `model`, the per-array `calibration` fitted on earlier days, `hourly_power`
    and `daily_energy`.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    tables.require("history_hours", PREDICTORS)
    tables.require("forecast_hours", PREDICTORS)
    train_df = load_examples_before(tables, first_day)
    output_model_spec().fit(train_df).save(f"{output_dir}/model")

    model = SQLTransformer.load(f"{output_dir}/model")
    is_past = F.col("date") < first_day
    past_predictions, future_predictions = (
        predict(
            model,
            get_day_ahead_forecast(
                tables["forecast_hours"].filter(date_filter), PREDICTORS
            ),
        )
        for date_filter in (is_past, ~is_past)
    )
    calibration = calibrate_arrays(
        tables["pv_arrays"], train_df, past_predictions.filter("sunelevation > 0")
    )
    calibration = write_table(calibration, f"{output_dir}/calibration.parquet")
    hourly_power = write_table(
        predict_array_power(future_predictions, calibration),
        f"{output_dir}/hourly_power.parquet",
    )
    write_table(
        aggregate_daily_forecast(hourly_power), f"{output_dir}/daily_energy.parquet"
    )
    return hourly_power


def day_ahead_energy_error(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Compare each array's day-ahead energy forecast with its actual metered energy.

    Runs `day_ahead_power_forecast`, so the error includes weather forecast error.
    """
    hourly_power = day_ahead_power_forecast(spark, data_dir, output, first_day)
    readings = Tables(spark, data_dir)["power_readings"]
    return compute_daily_energy_error(
        hourly_power, readings.filter(~is_before_day(first_day))
    )


def next_hour_power_nowcast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict each array's next-hour power from meter and weather data as of that hour's start."""
    tables = Tables(spark, data_dir)
    readings, arrays, _ = load_power_inputs(tables)
    return nowcast_power(readings, arrays, tables["forecast_hours"], first_day)


def correct_radiation_forecast(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Estimate the API's radiation forecast bias and correct subsequently issued forecasts."""
    tables = Tables(spark, data_dir)
    return radiation.correct_forecasts(
        tables["forecast_hours"], tables["history_hours"], first_test_day
    )


def estimate_missing_radiation(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Impute radiation from cloud cover and sun elevation for missing values and test hours."""
    return radiation.impute_radiation(
        Tables(spark, data_dir)["history_hours"], first_test_day
    )


def _examples(spark: SparkSession, data_dir: str, irradiance: bool = True) -> DataFrame:
    return power.build_examples(
        *load_power_inputs(Tables(spark, data_dir)), get_predictors(irradiance)
    )


def _split_by_date(
    examples: DataFrame, first_test_day: date
) -> tuple[DataFrame, DataFrame]:
    return split_train_test(examples, is_before_day(first_test_day))
