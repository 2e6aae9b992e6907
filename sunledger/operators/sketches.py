"""Archive-wide statistics from fixed-size sketches that are mergeable across tasks and days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import truncate_to_month
from sunledger.functions.rows import row_per_name
from sunledger.schema import PREDICTORS

# Approximate quantiles have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def quantile_sketch(value: Column | str, percentiles: Sequence[int]) -> Column:
    """Aggregate `value` into an array of approximate quantiles."""
    return F.percentile_approx(value, [p / 100 for p in percentiles], QUANTILE_ACCURACY)


def quantile_columns(quantiles_col: str, percentiles: Sequence[int]) -> list[Column]:
    """Expand a `quantile_sketch` array into columns with names like `p05`."""
    return [
        F.col(quantiles_col)[i].alias(f"p{p:02d}") for i, p in enumerate(percentiles)
    ]


def quantile_bucket(df: DataFrame, value_col: str, n_buckets: int) -> Column:
    """Return a zero-based index that splits rows into roughly equal buckets by `value_col`."""
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    splits = (
        df.approxQuantile(value_col, probabilities, 1 / QUANTILE_ACCURACY)
        if probabilities
        else []
    )
    return sum(((F.col(value_col) > split).cast("int") for split in splits), F.lit(0))


def estimate_monthly_quantiles(
    forecast_hours: DataFrame,
    elements: Sequence[str] = PREDICTORS,
    percentiles: Sequence[int] = (5, 50, 95),
) -> DataFrame:
    """Compute non-null counts and approximate quantiles per month and element in one scan."""
    summaries = [
        F.struct(
            F.count(e).alias("n"), quantile_sketch(e, percentiles).alias("quantiles")
        ).alias(e)
        for e in elements
    ]
    per_element = row_per_name("element", elements, lambda e: {"summary": F.col(e)})
    return (
        forecast_hours.groupBy(truncate_to_month("date").alias("month"))
        .agg(*summaries)
        .select("month", per_element)
        .select(
            "month",
            "element",
            "summary.n",
            *quantile_columns("summary.quantiles", percentiles),
        )
        .filter(F.col("n") > 0)
    )


def build_daily_coverage(forecast_hours: DataFrame) -> DataFrame:
    """Return the row count and HLL sketches of locations and location-hours per issue day."""

    def hll_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)

    return forecast_hours.groupBy(F.to_date("issued_at").alias("issue_day")).agg(
        F.count("*").alias("row_count"),
        hll_sketch("location").alias("locations"),
        hll_sketch("location", "date", "time").alias("location_hours"),
    )


def merge_daily_coverage(daily_coverage: DataFrame) -> DataFrame:
    """Roll up `build_daily_coverage` summaries into monthly and overall (`all`) coverage."""
    metrics = [
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("locations")).alias("locations"),
        F.hll_sketch_estimate(F.hll_union_agg("location_hours")).alias(
            "location_hours"
        ),
    ]
    month = F.substring_index(F.col("issue_day").cast("string"), "-", 2)
    monthly_coverage = daily_coverage.groupBy(month.alias("period")).agg(*metrics)
    return monthly_coverage.unionByName(
        daily_coverage.agg(F.lit("all").alias("period"), *metrics)
    )
