"""Linear regression on physics-based features.

Output is approximately a product of irradiance, geometry and a few loss factors.
Explicit interaction features let MLlib's closed-form least squares solver capture
what would otherwise require a tree ensemble and hundreds of passes over the data.
A fitted model is a plain `SQLTransformer` containing the feature engineering,
coefficients and output bounds, so any Spark job can load it and add `predicted`
at the cost of a projection.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.schema import MAX_RADIATION, get_predictors
from sunledger.sources.workspace import materialize

DEFAULT_PENALTY = 1e-4


@dataclass(frozen=True)
class ModelSpec:
    """A regression model specified as SQL expressions.

    `factors` defines the named terms that `features` multiply. `result` converts the
    regression's `estimate` to the final prediction, and `rule_of_thumb` is the fallback
    estimate when the training set is empty. `label` should be scaled to order 1.
    """

    factors: Mapping[str, str]
    features: Sequence[str]
    label: str
    result: str
    rule_of_thumb: str

    def fit(self, training: DataFrame) -> SQLTransformer:
        """Fit the model. `training` is scanned more than once and should be materialized."""
        factors = [f"{sql} AS {name}" for name, sql in self.factors.items()]
        prepared = training.selectExpr("*", *factors)
        estimate = (
            self.rule_of_thumb if training.isEmpty() else self._least_squares(prepared)
        )
        statement = "SELECT * FROM __THIS__"
        for projection in (
            ", ".join(factors),
            f"{estimate} AS estimate",
            f"{self.result} AS predicted",
        ):
            statement = f"SELECT *, {projection} FROM ({statement})"
        return SQLTransformer(statement=statement)

    def _least_squares(self, prepared: DataFrame) -> str:
        features = array_to_vector(F.expr(f"array({', '.join(self.features)})"))
        examples = prepared.select(
            features.alias("features"), F.expr(self.label).alias("label")
        )
        fitted = LinearRegression(solver="normal", regParam=DEFAULT_PENALTY).fit(
            examples
        )
        weights = [fitted.intercept, *fitted.coefficients.toArray().tolist()]
        # Round to six decimals to remove floating-point noise caused by task completion order.
        return " + ".join(
            f"{w:.6f}D * ({term})" for w, term in zip(weights, ["1", *self.features])
        )


def predict(model: SQLTransformer, df: DataFrame) -> DataFrame:
    """Return `df` with the model's `predicted` column added."""
    return model.transform(df).select(*df.columns, "predicted")


def split_train_test(
    examples: DataFrame, is_training: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize and split `examples`. If the training set is empty, so is the test set."""
    examples = materialize(examples)
    training = examples.filter(is_training)
    return training, training if training.isEmpty() else examples.filter(~is_training)


def _clamp_sql(sql: str, low: float, high: float) -> str:
    """Clamp a SQL expression to its plausible range so that invalid values cannot distort a fit."""
    return f"least(greatest({sql}, {low}D), {high}D)"


_SIN_ELEVATION_SQL = f"sin(radians({_clamp_sql('sunelevation', 0, 90)}))"
_CLOUD_FRACTION_SQL = f"{_clamp_sql('coalesce(cloudcover, 50)', 0, 100)} / 100"
# Reported radiation in kW/m², capped at the physical limit for the sun's elevation.
_REPORTED_IRRADIANCE_SQL = (
    f"least(greatest(solarradiation, 0) / 1000, 1.4 * {_SIN_ELEVATION_SQL} + 0.1)"
)
# Cloud attenuation model from Kasten and Czeplak (1980).
_ESTIMATED_IRRADIANCE_SQL = (
    f"{_SIN_ELEVATION_SQL} * (1 - 0.75 * pow({_CLOUD_FRACTION_SQL}, 3.4))"
)


def output_model_spec(irradiance: bool = True) -> ModelSpec:
    """Return the spec for predicting output as a fraction of rated power.

    The prediction is null if any predictor is missing, 0 at night, and otherwise in [0, 1].
    If `irradiance` is False, irradiance is estimated from sun elevation and cloud cover alone.
    """
    cos_elevation = f"cos(radians({_clamp_sql('sunelevation', 0, 90)}))"
    interaction_terms = (
        "1",
        "light",
        "height",
        "height * height",
        "east",
        "east * east",
        "north",
        "abs(north)",
        "cloud",
        "cloud * cloud",
        "cloud * abs(north)",
        "heat",
        "wind",
        "snow_cover",
        "wet",
        "wet * snow_cover",
    )
    has_null_predictor = " OR ".join(
        f"{name} IS NULL" for name in get_predictors(irradiance)
    )
    return ModelSpec(
        factors={
            "light": (
                _REPORTED_IRRADIANCE_SQL if irradiance else _ESTIMATED_IRRADIANCE_SQL
            ),
            "height": _SIN_ELEVATION_SQL,
            "east": f"{cos_elevation} * sin(radians(sunazimuth))",
            "north": f"{cos_elevation} * cos(radians(sunazimuth))",
            "cloud": _CLOUD_FRACTION_SQL,
            "heat": f"({_clamp_sql('temp', -40, 120)} - 50) / 50",
            "wind": f"{_clamp_sql('windspeed', 0, 40)} / 20",
            "snow_cover": f"{_clamp_sql('snowdepth', 0, 4)} / 4",
            "wet": "if(precip > 0, 1, 0)",
        },
        features=[
            *[f"light * {term}" for term in interaction_terms],
            "height",
            "height * cloud",
            "height * cloud * cloud",
            "abs(north) * (1 - cloud)",
        ],
        label=_clamp_sql("target", 0, 1),
        result=(
            f"CASE WHEN {has_null_predictor} THEN null WHEN sunelevation <= 0 THEN 0 "
            f"ELSE {_clamp_sql('estimate', 0, 1)} END"
        ),
        rule_of_thumb="0.9 * light",
    )


def radiation_model_spec() -> ModelSpec:
    """Return the spec for estimating radiation from sun elevation and cloud cover."""
    return ModelSpec(
        factors={"height": _SIN_ELEVATION_SQL, "cloud": _CLOUD_FRACTION_SQL},
        features=[
            f"pow(height, {i}) * pow(cloud, {j})" for i in (1, 2) for j in range(5)
        ],
        label=_REPORTED_IRRADIANCE_SQL,
        result=_clamp_sql("1000 * estimate", 0, MAX_RADIATION),
        rule_of_thumb=_ESTIMATED_IRRADIANCE_SQL,
    )


def correction_model_spec() -> ModelSpec:
    """Return the spec for predicting observed radiation from a forecast, discounted by lead time."""
    base_features = [
        "light",
        "light * cloud",
        "light * height",
        "height * height",
        *[f"height * pow(cloud, {power})" for power in range(4)],
    ]
    return ModelSpec(
        factors={
            "light": _REPORTED_IRRADIANCE_SQL,
            "height": _SIN_ELEVATION_SQL,
            "cloud": _CLOUD_FRACTION_SQL,
            "doubt": "1 - 3 / (3 + greatest(lead_days, 0))",
        },
        features=[*base_features, *[f"doubt * {feature}" for feature in base_features]],
        label=f"{_clamp_sql('observed_solarradiation', 0, MAX_RADIATION)} / 1000",
        result=_clamp_sql("1000 * estimate", 0, MAX_RADIATION),
        rule_of_thumb="light",
    )
