"""Solar radiation models: imputation for history and bias correction for forecasts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import is_before_day
from sunledger.models.regression import (
    correction_model_spec,
    predict,
    radiation_model_spec,
    split_train_test,
)
from sunledger.operators.accuracy import join_observations
from sunledger.operators.forecasts import ROW_KEY, get_predicted_hours
from sunledger.operators.history import HOUR_KEY, current_history
from sunledger.sources.workspace import materialize


def impute_radiation(history_hours: DataFrame, first_test_day: date) -> DataFrame:
    """Return a radiation `estimate` for daytime hours with cloud cover data not used in training.

    These are the hours with missing radiation and all hours on or after `first_test_day`.
    """
    history = current_history(
        history_hours, ["solarradiation", "sunelevation", "cloudcover"]
    )
    examples = history.filter(
        (F.col("sunelevation") > 0) & F.col("cloudcover").isNotNull()
    )
    is_training = F.col("solarradiation").isNotNull() & is_before_day(first_test_day)
    training, holdout = split_train_test(examples, is_training)
    estimated = predict(radiation_model_spec().fit(training), holdout)
    return estimated.select(
        *HOUR_KEY, "solarradiation", F.col("predicted").alias("estimate")
    )


def correct_forecasts(
    forecast_hours: DataFrame, history_hours: DataFrame, first_test_day: date
) -> DataFrame:
    """Correct the daytime radiation of forecasts issued on or after `first_test_day`.

    The model is trained on forecasts for earlier hours and their matching observations.
    """
    raw = F.col("solarradiation")
    observed = F.col("observed_solarradiation")
    daytime = forecast_hours.filter((F.col("sunelevation") > 0) & raw.isNotNull())
    forecast = get_predicted_hours(
        daytime, ["issued_at", "solarradiation", "sunelevation", "cloudcover"]
    )
    examples = materialize(
        join_observations(forecast, history_hours, ["solarradiation"], "left")
    )
    model = correction_model_spec().fit(
        examples.filter(observed.isNotNull() & is_before_day(first_test_day))
    )
    return predict(
        model, examples.filter(~is_before_day(first_test_day, "issued_at"))
    ).select(
        *ROW_KEY,
        raw.alias("raw_radiation"),
        observed.alias("observed_radiation"),
        F.col("predicted").alias("corrected_radiation"),
    )
