"""Sufficient statistics (count, means and covariances) for correlations and linear models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a group of rows, with a size independent of the row count."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, summary: Sequence[Mapping]) -> Moments:
        """Build an instance from an `aggregate_moments` `summary`, with one entry per variable."""
        fields = ("mean", "covariance", "low", "high")
        mean, packed_cov, low, high = (
            np.array([entry[f] for entry in summary]) for f in fields
        )
        row_idx, offset = np.indices(packed_cov.shape)
        col_idx = (row_idx + offset) % len(mean)
        covariance = np.empty((len(mean), len(mean)))
        covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = packed_cov
        return cls(summary[0]["count"], mean, covariance, low, high)

    def __add__(self, other: Moments) -> Moments:
        """Return the combined moments of both groups."""
        count = self.count + other.count
        weight = other.count / count
        delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(
            count, self.mean + weight * delta, within_cov + between_cov, low, high
        )

    @property
    def spread(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for constant columns despite rounding error."""
        return np.sqrt(np.diag(self.covariance)) * (self.low < self.high)

    def correlation(self, a: int, b: int) -> float | None:
        scale = self.spread[a] * self.spread[b]
        return float(self.covariance[a, b] / scale) if scale else None


def aggregate_moments(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Aggregate `columns`, which must be non-null, into a `summary` per group; see `Moments.of`.

    Spark accumulates covariances around running means, so large offsets do not lose
    precision. Each row of the covariance matrix is aggregated as a separate group,
    which keeps the generated code small enough for the JVM to compile. The matrix is
    symmetric, so each row covers only the next half of the variables, wrapping around.
    """
    n = len(columns)
    covariates = [
        F.col("values")[(F.col("variable") + offset) % n]
        for offset in range(n // 2 + 1)
    ]
    variable_stats = F.struct(
        "variable",
        F.count("*").alias("count"),
        F.avg("value").alias("mean"),
        F.array(*[F.covar_pop("value", other) for other in covariates]).alias(
            "covariance"
        ),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return (
        df.select(*keys, F.array(*columns).alias("values"))
        .select("*", F.posexplode("values").alias("variable", "value"))
        .groupBy(*keys, "variable")
        .agg(variable_stats.alias("line"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("line")).alias("summary"))
    )


def collect_moments_by(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[object, Moments]:
    """Collect moments by a low-cardinality `group`, such as fold or date, sorted by group key."""
    summaries = aggregate_moments(
        df.withColumn("group", group), columns, ["group"]
    ).collect()
    return {key: Moments.of(summary) for key, summary in sorted(summaries)}
