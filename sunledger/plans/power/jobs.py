"""Jobs that relate measured power output to the weather."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sunledger.models import meter_gaps, orientation, physics
from sunledger.models.gain import fit_robust_gain
from sunledger.operators import power
from sunledger.operators.distributions import compute_correlations
from sunledger.schema import PREDICTORS
from sunledger.sources.arrow import create_small_dataframe
from sunledger.sources.tables import Tables
from sunledger.sources.workspace import (
    scoped_materializer,
    resolve_output_folder,
    write_table,
)

FIRST_TEST_DAY = date(2024, 4, 10)


def load_power_inputs(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the readings, arrays and history tables used by the power operators."""
    return tables["power_readings"], tables["pv_arrays"], tables["history_hours"]


def power_training_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Build the labelled dataset used to train and evaluate output models.

    Writes `examples`, partitioned by split, and `left_out`, the count of excluded
    readings by reason. The counts are collected as observed metrics during the write.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    exclusion_reason = F.col("left_out")
    observation = Observation()
    metrics = [
        F.count_if(exclusion_reason == reason).alias(reason)
        for reason in power.EXCLUSION_REASONS
    ]
    split = power.train_test_label(first_test_day)
    examples = (
        power.screen_readings(*load_power_inputs(tables))
        .observe(observation, F.count("*").alias("current"), *metrics)
        .filter(exclusion_reason.isNull())
        .select(
            *power.READING_KEY, "location", split.alias("split"), "target", *PREDICTORS
        )
    )
    saved_examples = write_table(examples, f"{output_dir}/examples.parquet", ["split"])

    counts = dict(observation.get)
    counts["repeated_or_superseded"] = tables["power_readings"].count() - counts.pop(
        "current", 0
    )
    report = create_small_dataframe(
        spark, counts.items(), "reason string, readings bigint"
    )
    write_table(report, f"{output_dir}/left_out.parquet")
    return saved_examples


def panel_incidence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sun position features, including the angle of incidence on each array's panels."""
    return power.build_incidence_features(*load_power_inputs(Tables(spark, data_dir)))


def feature_power_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the predictors with output, and with each other to reveal redundant features."""
    examples = power.build_examples(*load_power_inputs(Tables(spark, data_dir)))
    return compute_correlations(examples.select(*PREDICTORS, "target"))


def snow_bifacial_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether snow cover increases output more for bifacial arrays than for others."""
    return power.compute_snow_bifacial_gain(*load_power_inputs(Tables(spark, data_dir)))


def heat_wind_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether heat reduces output, and whether wind offsets part of the loss."""
    return power.compute_heat_wind_effect(*load_power_inputs(Tables(spark, data_dir)))


def array_outages(spark: SparkSession, data_dir: str, min_hours: int = 3) -> DataFrame:
    """Find outages: periods when an array produced no power despite sunny weather."""
    return power.find_outages(*load_power_inputs(Tables(spark, data_dir)), min_hours)


def robust_array_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each array's yield per unit of irradiance, robust to outages and meter spikes."""
    return fit_robust_gain(
        power.get_sunny_hours(*load_power_inputs(Tables(spark, data_dir)))
    )


def estimate_panel_orientation(
    spark: SparkSession, data_dir: str, min_hours: int = 48
) -> DataFrame:
    """Estimate each array's panel orientation, to fill in missing angles and validate known ones."""
    sunny_hours = power.get_sunny_hours(
        *load_power_inputs(Tables(spark, data_dir)), orientation.WEATHER_COLUMNS
    )
    return orientation.panel_orientation(sunny_hours, min_hours)


def expected_array_output(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the expected output of every array, metered or not, from its specs and the weather.

    Writes `hourly_output` and `ratings`, which holds each array's expected energy and performance
    ratio (metered / expected energy). A low ratio indicates an underperforming array.
    """
    readings, arrays, history = load_power_inputs(Tables(spark, data_dir))
    output_dir = resolve_output_folder(spark, output)
    hourly_output = physics.compute_expected_output(arrays, history, readings)
    hourly_output = write_table(hourly_output, f"{output_dir}/hourly_output.parquet")
    write_table(
        physics.compute_performance_ratios(hourly_output),
        f"{output_dir}/ratings.parquet",
    )
    return hourly_output


def complete_meter_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_every: int = meter_gaps.HOLDOUT_INTERVAL,
) -> DataFrame:
    """Build a gap-free hourly series for each array, imputing missing or invalid meter readings.

    About one day in `test_every` is held out and also imputed to measure the error; 0 disables
    the holdout. Writes the `series` and each array's `monthly_energy`.
    """
    inputs = load_power_inputs(Tables(spark, data_dir))
    output_dir = resolve_output_folder(spark, output)
    with scoped_materializer() as materializer:
        series = meter_gaps.impute_meter_gaps(*inputs, materializer, test_every)
        series = write_table(series, f"{output_dir}/series.parquet")
    write_table(
        meter_gaps.aggregate_monthly_energy(series),
        f"{output_dir}/monthly_energy.parquet",
    )
    return series
