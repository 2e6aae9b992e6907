"""Output model for weather with missing values, such as raw exports or partial API responses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.geometry import cos_degrees
from sunledger.models.regression import output_model_spec, predict
from sunledger.schema import PREDICTORS

# Defaults for missing predictors: a mild, dry hour with 50% cloud cover.
_IMPUTATION_DEFAULTS = {
    "temp": 50.0,
    "precip": 0.0,
    "snowdepth": 0.0,
    "windspeed": 5.0,
    "cloudcover": 50.0,
    "solarenergy": 0.0,
}
_DEFAULT_NOON_ELEVATION = 50


def get_available_predictors(*sources: DataFrame) -> list[str]:
    """Return the predictors that have at least one non-null value in every source."""
    counts = [source.agg(*map(F.count, PREDICTORS)).first() for source in sources]
    return [
        name for name, *source_counts in zip(PREDICTORS, *counts) if all(source_counts)
    ]


@dataclass(frozen=True)
class FallbackModel:
    """A primary model for hours with radiation data and a fallback for hours without it.

    Both use only the input predictors listed in `offered`.
    """

    offered: Sequence[str]
    with_radiation: SQLTransformer
    without_radiation: SQLTransformer

    @classmethod
    def fit(
        cls, examples: DataFrame, available_predictors: Sequence[str]
    ) -> FallbackModel:
        """Fit both models on materialized examples with `ts`, `target` and nullable predictors."""
        daylight = _impute_predictors(examples, available_predictors).filter(
            "sunelevation > 0"
        )
        radiation_examples = daylight.dropna(subset="solarradiation")
        return cls(
            available_predictors,
            output_model_spec().fit(radiation_examples),
            output_model_spec(irradiance=False).fit(daylight),
        )

    def predict(self, weather: DataFrame) -> DataFrame:
        """Replace the predictors with `predicted`, a non-null fraction of rated power."""
        primary = predict(
            self.with_radiation, _impute_predictors(weather, self.offered)
        )
        with_fallback = predict(
            self.without_radiation, primary.withColumnRenamed("predicted", "better")
        )
        combined = with_fallback.withColumn(
            "predicted", F.coalesce("better", "predicted")
        )
        return combined.drop("better", *PREDICTORS)


def _impute_predictors(
    weather: DataFrame, available_predictors: Sequence[str]
) -> DataFrame:
    """Null out unavailable predictors, then impute all missing values except radiation."""
    azimuth = F.hour("ts") * 15.0
    elevation = -_DEFAULT_NOON_ELEVATION * cos_degrees(azimuth)
    defaults = {
        "sunazimuth": azimuth,
        "sunelevation": elevation,
        **_IMPUTATION_DEFAULTS,
    }

    def impute(name: str) -> Column:
        value = (
            F.col(name) if name in available_predictors else F.lit(None).cast("double")
        )
        return F.coalesce(value, F.lit(defaults.get(name)))

    return weather.withColumns({name: impute(name) for name in PREDICTORS})
