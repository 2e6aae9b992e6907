"""Skew-tolerant running sums and maxima over ordered groups.

A standard window sorts an entire group in one task. Here, large groups are
range-partitioned into slices. Each slice is windowed independently, then combined
with the aggregate of preceding slices from a table with one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from sunledger import settings
from sunledger.sources.workspace import materialize

MAX_SLICES = 20_000
MIN_SLICE_ROWS = 64
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate over `value`, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_aggregate(value: Column) -> MergeableAggregate:
    """Return a sum aggregate that yields 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return a max aggregate that yields null for empty input.

    For a struct whose first field is the ordering column, this selects the latest row.
    """
    return MergeableAggregate(value, F.max, F.greatest)


def fold_earlier_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_col: str | None,
    **aggs: MergeableAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the preceding rows in each group.

    `slice_col` must be non-decreasing with respect to `order`. It is null
    for all rows of groups that are not split.
    """
    if slice_col is None:
        row_window = _preceding_rows_window(keys, order)
        running_cols = {
            name: agg.combine(agg.aggregate(agg.value).over(row_window), F.lit(None))
            for name, agg in aggs.items()
        }
        return df.withColumns(running_cols)

    slice_keys = [*keys, slice_col]
    summaries = (
        df.filter(F.col(slice_col).isNotNull())
        .groupBy(*slice_keys)
        .agg(*[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()])
    )
    slice_window, row_window = _preceding_rows_window(
        keys, slice_col
    ), _preceding_rows_window(slice_keys, order)
    prefix_aggs = F.struct(
        *[
            agg.aggregate(F.col(name)).over(slice_window).alias(name)
            for name, agg in aggs.items()
        ]
    )
    return (
        df.withColumns(
            {
                name: agg.aggregate(agg.value).over(row_window)
                for name, agg in aggs.items()
            }
        )
        .join(
            summaries.select(*slice_keys, prefix_aggs.alias("carried")),
            slice_keys,
            "left",
        )
        .select(
            *df.columns,
            *[
                agg.combine(F.col(name), F.col(f"carried.{name}")).alias(name)
                for name, agg in aggs.items()
            ],
        )
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouping keys and an ordering column, with range boundaries (`cuts`) for oversized groups."""

    keys: Sequence[str]
    order: str
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: str, min_slices: int = 1
    ) -> OrderedGroups:
        """Detect oversized groups in `df` and compute their range boundaries.

        Boundaries come from a sample, which affects partitioning but not results.
        Slice size grows with the table, so there are at most about `MAX_SLICES` boundaries,
        with a fixed number of sampled rows for each. `df` is scanned twice and should be
        cheap to read. Slices are kept small enough for `df` to fill `min_slices` of them.
        """
        row_count = df.count()
        target_slice_rows = max(row_count // min_slices, MIN_SLICE_ROWS)
        slice_rows = min(settings.get_slice_rows(df.sparkSession), target_slice_rows)
        slice_rows = max(slice_rows, row_count // MAX_SLICES)
        if row_count <= 2 * slice_rows:
            return cls(keys, order)

        step = min(SAMPLES_PER_SLICE, slice_rows)
        sampled = df.select(*keys, order).sample(step / slice_rows, seed=0)
        sorted_values = F.sort_array(F.collect_list(order))
        boundaries = materialize(
            sampled.groupBy(*keys)
            .agg(
                F.filter(sorted_values, lambda _, i: i % step == step - 1).alias("cuts")
            )
            .filter(F.size("cuts") >= 2)
        )
        max_boundaries = boundaries.agg(F.max(F.size("cuts"))).first()[0]
        return (
            cls(keys, order, boundaries, max_boundaries)
            if max_boundaries
            else cls(keys, order)
        )

    def fold_earlier_rows(self, df: DataFrame, **aggs: MergeableAggregate) -> DataFrame:
        """Add a column per aggregate, computed over the preceding rows in each group."""
        if self.cuts is None:
            return fold_earlier_rows(df, self.keys, self.order, None, **aggs)
        sliced = materialize(self._with_slice(df))
        return fold_earlier_rows(sliced, self.keys, self.order, "slice", **aggs).drop(
            "slice"
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add `slice`, the count of boundaries at or below each row, via unrolled binary search."""
        slice_index = F.col("slice")
        df = df.join(F.broadcast(self.cuts), list(self.keys), "left")
        df = df.withColumn("slice", F.when(F.col("cuts").isNotNull(), 0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = slice_index + (1 << bit)
            reaches_boundary = F.get("cuts", candidate - 1) <= F.col(self.order)
            df = df.withColumn(
                "slice", F.when(reaches_boundary, candidate).otherwise(slice_index)
            )
        return df.drop("cuts")


def with_count_below(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add `below`, the sum of `count_col` over smaller values in the group, for exact ranking.

    `counts` must have one row per group and value.
    """
    counts = materialize(counts)
    groups = OrderedGroups.measure(counts, keys, value_col)
    return groups.fold_earlier_rows(counts, below=sum_aggregate(F.col(count_col)))


def with_rank(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add each row's 0-based `rank` within its group, distributing the work across all partitions.

    `df` should be materialized. Keys must be non-null and `order` must be unique within a group.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = OrderedGroups.measure(df, keys, order, min_slices=2 * num_partitions)
    return groups.fold_earlier_rows(df, rank=sum_aggregate(F.lit(1)))


def _preceding_rows_window(keys: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
