"""Select the top N or latest rows per key without shuffling entire groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based `rank`.

    Spark plans a filter applied directly to a row number as a `WindowGroupLimit`:
    each task keeps at most `n` rows per key before the shuffle. A heavily skewed
    key therefore costs no more than any other.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the entire row with the highest `order_by` value per key, preserving its nulls.

    Duplicates and superseded rows are dropped before the shuffle, as in `top_n_per_key`.
    """
    return top_n_per_key(df, keys, [F.desc(column) for column in order_by], 1).drop(
        "rank"
    )
