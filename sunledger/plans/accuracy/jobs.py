"""Jobs that evaluate forecasts against observations."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import accuracy
from sunledger.sources.tables import Tables


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by location, weather element and lead time in days."""
    tables = Tables(spark, data_dir)
    return accuracy.compute_error_by_lead(
        tables["forecast_hours"], tables["history_hours"]
    )


def forecast_skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the paid day-ahead radiation forecast with a previous-day persistence baseline."""
    tables = Tables(spark, data_dir)
    return accuracy.compute_skill_vs_persistence(
        tables["forecast_hours"], tables["history_hours"]
    )


def precip_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast precipitation probabilities with observed frequencies."""
    tables = Tables(spark, data_dir)
    return accuracy.compute_probability_calibration(
        tables["forecast_hours"], tables["history_hours"]
    )


def precip_type_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-ahead forecast's confusion matrix for rain, snow and dry hours."""
    tables = Tables(spark, data_dir)
    return accuracy.compute_precip_confusion_matrix(
        tables["forecast_hours"], tables["history_hours"]
    )


def approx_radiation_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate radiation error bands by lead time in days and forecast sky condition."""
    tables = Tables(spark, data_dir)
    return accuracy.estimate_radiation_error_bands(
        tables["forecast_hours"], tables["history_hours"]
    )


def adaptive_forecast_bias(
    spark: SparkSession, data_dir: str, rate: float = 0.2, max_pull: float = 5.0
) -> DataFrame:
    """Track each location's temperature bias over time, capping the influence of any one day."""
    tables = Tables(spark, data_dir)
    return accuracy.track_adaptive_bias(
        tables["forecast_hours"], tables["history_hours"], rate, max_pull
    )
