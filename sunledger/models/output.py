"""Output model evaluation, prediction intervals, calibration and forecast scoring."""

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.measures import root_mean_square
from sunledger.models.regression import predict
from sunledger.operators.history import HOUR_KEY
from sunledger.operators.power import READING_KEY, get_current_readings, has_capacity
from sunledger.sources.workspace import materialize

# Number of predicted-output bins used to group residuals.
NUM_ERROR_BINS = 10
# Weight of the fleet-wide prior in calibration, in hours at rated power.
PRIOR_HOURS = 10
# Approximate number of arrays per salt bucket when a location is split across tasks.
ARRAYS_PER_GROUP = 256


def build_holdout_report(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return holdout MAE and RMSE for the `model` and for a constant `training_mean` baseline."""
    mean = F.lit(training.agg(F.avg("target")).first()[0]).cast("double")
    error = F.col("guess") - F.col("target")
    return (
        predictions.select(
            "target", F.col("predicted").alias("model"), mean.alias("training_mean")
        )
        .unpivot("target", ["model", "training_mean"], "predictor", "guess")
        .groupBy("predictor")
        .agg(
            F.count("*").alias("examples"),
            F.avg(F.abs(error)).alias("mae"),
            root_mean_square(error).alias("rmse"),
        )
    )


def add_prediction_intervals(
    model: SQLTransformer,
    training: DataFrame,
    df: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Add target quantile columns, such as `p10`, to `df`.

    Each is the prediction plus that quantile of the training residuals in the same
    predicted-output bin, floored at 0. Residuals are clipped to [-1, 1] and rounded
    to 0.001, which bounds the size of the histograms used to compute the quantiles.
    """
    predicted = F.col("predicted")
    # Errors grow fastest at low output, so the bins are narrowest there.
    bin_id = F.least(
        F.floor(F.sqrt(predicted) * NUM_ERROR_BINS), F.lit(NUM_ERROR_BINS - 1)
    ).cast("int")
    residual = F.greatest(F.least(F.col("target") - predicted, F.lit(1.0)), F.lit(-1.0))
    quantiles = F.percentile(
        F.rint(residual * 1000) / 1000, [p / 100 for p in percentiles]
    )
    bin_quantiles = dict(
        predict(model, training).groupBy(bin_id).agg(quantiles).collect()
    )
    bin_quantiles = bin_quantiles or {0: [0.0] * len(percentiles)}

    nearest_quantiles = [
        bin_quantiles[min(bin_quantiles, key=lambda k: (abs(k - b), k))]
        for b in range(NUM_ERROR_BINS)
    ]
    bounds = [
        F.greatest(predicted + F.lit(list(offsets))[bin_id], F.lit(0.0)).alias(
            f"p{percentile:02d}"
        )
        for percentile, offsets in zip(percentiles, zip(*nearest_quantiles))
    ]
    return predict(model, df).select(*df.columns, *bounds)


def calibrate_arrays(
    arrays: DataFrame, examples: DataFrame, scored: DataFrame
) -> DataFrame:
    """Add a `factor` to each rated array: its actual-to-predicted ratio over past `scored` hours.

    A model trained on observed weather inherits the bias of the forecasts it scores
    and ignores per-array differences. The factor corrects both. It is shrunk towards
    the fleet-wide factor for arrays with few hours, and outages are excluded.
    """
    totals = materialize(
        examples.filter(F.col("target") > 0)
        .join(scored.dropna(subset="predicted"), HOUR_KEY)
        .groupBy("array_id")
        .agg(
            F.sum(F.least("target", F.lit(1.0))).alias("made"),
            F.sum("predicted").alias("expected"),
        )
    )

    def smoothed_ratio(
        actual: Column | str, expected: Column | str, prior: float
    ) -> Column:
        return (F.zeroifnull(actual) + prior * PRIOR_HOURS) / (
            F.zeroifnull(expected) + PRIOR_HOURS
        )

    fleet_factor = totals.agg(
        smoothed_ratio(F.sum("made"), F.sum("expected"), 1.0)
    ).first()[0]
    rated_arrays = arrays.filter(has_capacity()).join(totals, "array_id", "left")
    return rated_arrays.select(
        *arrays.columns,
        smoothed_ratio("made", "expected", fleet_factor).alias("factor"),
    )


def predict_array_power(
    scored: DataFrame, calibrated_arrays: DataFrame, origin: str = "snapshot_id"
) -> DataFrame:
    """Convert the predicted fraction of rated power per location and hour to kW per array.

    The join fans out, which Spark cannot infer from the input sizes. Locations with
    many arrays are therefore salted, and their hours are replicated to each bucket.
    The `origin` column, which identifies the forecast, is preserved.
    """
    num_buckets = F.ceil(F.count("*") / ARRAYS_PER_GROUP).alias("groups")
    bucket_counts = materialize(calibrated_arrays.groupBy("location").agg(num_buckets))
    salted_arrays = calibrated_arrays.join(bucket_counts, "location").withColumn(
        "group", F.pmod(F.xxhash64("array_id"), F.col("groups"))
    )
    replicated_hours = scored.join(bucket_counts, "location").withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    )
    capacity_factor = F.col("predicted") * F.col("factor")
    power = F.when(capacity_factor > 1, 1.0).otherwise(capacity_factor) * F.col(
        "capacity_kw"
    )
    return salted_arrays.join(replicated_hours, ["location", "group"]).select(
        *READING_KEY, origin, power.alias("predicted_kw")
    )


def aggregate_daily_forecast(hourly: DataFrame) -> DataFrame:
    """Return predicted kWh and the number of hours with a prediction, per array and date."""
    return hourly.groupBy("array_id", F.to_date("ts").alias("date")).agg(
        F.count("predicted_kw").alias("hours"),
        F.sum("predicted_kw").alias("predicted_kwh"),
    )


def compute_daily_energy_error(hourly: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare predicted and metered kWh per array and date, over the hours that have both."""
    return (
        hourly.join(get_current_readings(readings), READING_KEY)
        .dropna(subset=["predicted_kw", "power_kw"])
        .groupBy("array_id", F.to_date("ts").alias("date"))
        .agg(
            F.count("*").alias("hours"),
            F.sum("predicted_kw").alias("predicted_kwh"),
            F.sum("power_kw").alias("metered_kwh"),
        )
        .withColumn("error_kwh", F.col("predicted_kwh") - F.col("metered_kwh"))
    )
