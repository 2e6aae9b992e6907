"""Salted joins for skewed data, where a few keys account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.sources.arrow import create_small_dataframe


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute `left.join(right, on, how)`, spreading each hot key of `left` over several tasks.

    A key is hot if it has more than half as many `left` rows as an average shuffle partition.
    Its rows are salted with a hash of the `spread_by` columns (all by default), and matching
    `right` rows are replicated for every salt. Adaptive query execution cannot handle this:
    it detects skew from compressed input size, so it misses both duplicates and join fan-out.

    Keys are counted in a pass over `left` unless `counts` provides a cheaper source of the
    `on` and `count` columns. The counts affect only the plan, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched rows of its right side"
        )
    hot_keys = _hot_keys(left.groupBy(*on).count() if counts is None else counts, on)
    if hot_keys is None:
        return left.join(right, list(on), how)

    def add_salt_counts(df: DataFrame) -> DataFrame:
        join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in on]
        return df.join(F.broadcast(hot_keys), join_condition, "left")

    n_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*(spread_by or left.columns)), n_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_left = add_salt_counts(left).select(*left.columns, row_salt.alias("_salt"))
    replicated_right = add_salt_counts(right).select(
        *right.columns, exploded_salts.alias("_salt")
    )
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")


def _hot_keys(counts: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the hot keys (fewer than two per shuffle partition) and their salt counts, or None."""
    spark = counts.sparkSession
    n_buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    total_rows = counts.agg(F.sum("count")).scalar()
    n_salts = F.least(
        F.ceil(F.try_divide(F.col("count") * n_buckets, total_rows)), F.col("count")
    )
    key_columns = [F.col(key).alias(f"_hot_{key}") for key in on]
    hot_keys = counts.select(*key_columns, n_salts.alias("_salts")).filter(
        F.col("_salts") > 1
    )
    rows = hot_keys.collect()
    return (
        create_small_dataframe(spark, rows, hot_keys.schema.toDDL()) if rows else None
    )
