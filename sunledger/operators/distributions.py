"""Statistics that require exact ranks over entire tables.

Values are aggregated into counts first, so ranking processes one row per distinct
value and heavily skewed columns cost nothing extra.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger import settings
from sunledger.operators.forecasts import get_predicted_hours
from sunledger.operators.history import current_history
from sunledger.operators.moments import collect_moments_by
from sunledger.operators.ordered import with_count_below
from sunledger.operators.skew import salted_join
from sunledger.schema import PREDICTORS
from sunledger.sources.arrow import create_small_dataframe
from sunledger.sources.workspace import materialize

NUM_BINS = 10

# Size of one (value, rank) pair.
_RANK_BYTES = 16


def compute_distribution_shift(
    history_hours: DataFrame,
    forecast_hours: DataFrame,
    elements: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Compute the population stability index (PSI) of forecasts over exact history deciles."""
    sides = ("history", "forecast")
    history = current_history(history_hours, elements).select(
        F.lit("history").alias("side"), *elements
    )
    forecast = get_predicted_hours(forecast_hours, elements).select(
        F.lit("forecast"), *elements
    )
    counts = (
        history.union(forecast)
        .unpivot("side", list(elements), "element", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("element", "value")
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in sides])
    )
    ranked = with_count_below(counts, ["element"], "value", "history")
    # Small enough to broadcast: one row per element.
    totals = F.broadcast(
        ranked.groupBy("element")
        .agg(*[F.sum(side).alias(f"{side}_count") for side in sides])
        .filter((F.col("history_count") > 0) & (F.col("forecast_count") > 0))
    )

    # A value exceeds the k-th decile if and only if at least k/10 of history values are smaller.
    bin_index = F.expr(f"least({NUM_BINS} * below div history_count, {NUM_BINS - 1})")
    group_cols = ["element", "history_count", "forecast_count"]
    bins = (
        ranked.join(totals, "element")
        .groupBy(*group_cols, bin_index)
        .agg(
            *[F.sum(side).alias(side) for side in sides],
            *[
                F.sum(F.col("value") * F.col(side)).alias(f"{side}_sum")
                for side in sides
            ],
        )
    )

    def psi_term(history_bin_count: Column, forecast_bin_count: Column) -> Column:
        expected = (history_bin_count + 0.5) / (F.col("history_count") + 0.5 * NUM_BINS)
        actual = (forecast_bin_count + 0.5) / (F.col("forecast_count") + 0.5 * NUM_BINS)
        return (actual - expected) * F.log(actual / expected)

    nonempty_bins_psi = F.sum(psi_term(F.col("history"), F.col("forecast")))
    empty_bins_psi = (NUM_BINS - F.count("*")) * psi_term(F.lit(0), F.lit(0))
    means = [
        (F.sum(f"{side}_sum") / F.col(f"{side}_count")).alias(f"{side}_mean")
        for side in sides
    ]
    return bins.groupBy(*group_cols).agg(
        *means, (nonempty_bins_psi + empty_bins_psi).alias("psi")
    )


def compute_average_ranks(df: DataFrame) -> DataFrame:
    """Replace each value with its rank within its column, assigning ties their average rank.

    Rows stay in wide format. A column's rank lookup is broadcast if it fits the session's
    broadcast threshold. Otherwise it costs one shuffle, with hot keys such as 0 salted.
    `df` is scanned twice and must be a materialized table of non-null doubles.
    """
    cells = df.select(F.posexplode(F.array(*df.columns)).alias("variable", "value"))
    counts = cells.groupBy("variable", "value").count()
    ranks = materialize(with_count_below(counts, ["variable"], "value", "count"))
    distinct_counts = dict(ranks.groupBy("variable").count().collect())
    max_broadcast_rows = (
        settings.get_broadcast_threshold(df.sparkSession) // _RANK_BYTES
    )
    rank = (F.col("below") + (F.col("count") + 1) / 2).alias("rank")

    columns = [f"column_{index}" for index in range(len(df.columns))]
    ranked = df.toDF(*columns).withColumn("row", F.monotonically_increasing_id())
    for index, column in enumerate(columns):
        lookup = ranks.filter(F.col("variable") == index).withColumnRenamed(
            "value", column
        )
        if distinct_counts.get(index, 0) <= max_broadcast_rows:
            # xxhash64 is collision-free on doubles, and Spark stores integer join keys compactly.
            join_key = F.xxhash64(F.col(column).cast("double")).alias("key")
            ranked = ranked.select("*", join_key).join(
                F.broadcast(lookup.select(join_key, rank)), "key"
            )
        else:
            ranked = salted_join(
                ranked,
                lookup.select(column, rank),
                [column],
                spread_by=["row"],
                counts=lookup,
            )
        ranked = ranked.withColumn(column, F.col("rank")).select(*columns, "row")
    return ranked.drop("row").toDF(*df.columns)


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations, null if either column is constant."""
    columns = sorted(df.columns)
    values = materialize(df)
    values_and_ranks = values.withColumn("ranked", F.lit(False)).union(
        compute_average_ranks(values).withColumn("ranked", F.lit(True))
    )
    group_moments = collect_moments_by(values_and_ranks, columns, F.col("ranked"))
    count = group_moments[False].count if group_moments else 0
    pairs = [
        (
            columns[a],
            columns[b],
            count,
            *[m.correlation(a, b) for m in group_moments.values()],
        )
        for a, b in combinations(range(len(columns)), 2)
    ]
    return create_small_dataframe(
        df.sparkSession,
        pairs,
        "variable_a string, variable_b string, examples bigint, pearson double, spearman double",
    )
