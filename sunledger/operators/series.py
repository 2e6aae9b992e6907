"""Partition hourly time series into calendar blocks so that no task holds a whole series.

A series has at most one row per hour `ts`, so the size of a block is bounded
regardless of the length of the series.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from sunledger import settings
from sunledger.functions.clock import to_epoch_hour

Aggregate = Callable[[Column], Column]


def assign_overlapping_blocks(
    df: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add each row's epoch `hour` and `block`, replicating boundary rows to neighbouring blocks.

    Within `block_window`, every row can then access up to `look_back` preceding and
    `look_ahead` following hours. Filter on `own` afterwards to drop the replicas.
    """
    block_hours = settings.block_hours(df.sparkSession)
    hour = F.col("hour")
    blocks = F.sequence(
        F.floor((hour - look_ahead) / block_hours),
        F.floor((hour + look_back) / block_hours),
    )
    # A plain equality would push an inferred filter into some scans, preventing their reuse.
    is_own_block = F.col("block").eqNullSafe(F.floor(hour / block_hours))
    return (
        df.withColumn("hour", to_epoch_hour("ts"))
        .withColumn("block", F.explode(blocks))
        .withColumn("own", is_own_block)
    )


def block_window(*keys: str) -> WindowSpec:
    """Return a time-ordered window partitioned by series and block. Range frames are in hours."""
    return Window.partitionBy(*keys, "block").orderBy("hour")


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    same: Sequence[str] = (),
    max_step: int | None = None,
    min_hours: int = 1,
    totals: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive rows equal in `same` and at most `max_step` hours apart.

    `df` must contain only the `own` rows from `assign_overlapping_blocks`.

    Returns the keys, `same`, `start_ts`, `end_ts`, the row count as `hours`, and each
    column of `totals` aggregated by its function. These functions must also be valid
    for merging their own partial results, as sum and max are.

    Gaps-and-islands detection runs per block. Only a block's first and last runs can
    continue into another block, so only those two are merged across the series.
    """
    totals = {"start_ts": F.min, "end_ts": F.max, "hours": F.sum, **(totals or {})}
    agg_exprs = [
        aggregate(F.col(name)).alias(name) for name, aggregate in totals.items()
    ]
    meets_min_hours = F.col("hours") >= min_hours

    def continues_run(window: WindowSpec) -> Column:
        step = to_epoch_hour("start_ts") - to_epoch_hour(F.lag("end_ts").over(window))
        is_continuation = step.isNotNull() if max_step is None else step <= max_step
        for name in same:
            is_continuation &= F.col(name).eqNullSafe(F.lag(name).over(window))
        return is_continuation

    def assign_run_ids(
        segments: DataFrame, window: WindowSpec, is_continuation: Column
    ) -> DataFrame:
        flagged = segments.withColumn(
            "starts_run", F.when(is_continuation, 0).otherwise(1)
        )
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return flagged.withColumn("run", F.sum("starts_run").over(cumulative_window))

    hourly_segments = df.withColumns(
        {"start_ts": F.col("ts"), "end_ts": F.col("ts"), "hours": F.lit(1)}
    )
    local_window = block_window(*keys)
    at_edge = (
        F.lag("hour").over(local_window).isNull()
        | F.lead("hour").over(local_window).isNull()
    )
    block_runs = (
        assign_run_ids(
            hourly_segments.withColumn("at_edge", at_edge),
            local_window,
            continues_run(local_window),
        )
        .groupBy(*keys, "block", "run", *same)
        .agg(F.bool_or("at_edge").alias("at_edge"), *agg_exprs)
        .filter(F.col("at_edge") | meets_min_hours)
        .withColumn("inner_block", F.when(~F.col("at_edge"), F.col("block")))
    )

    merge_window = Window.partitionBy(*keys, "inner_block").orderBy("start_ts")
    crosses_edge = F.col("block") != F.lag("block").over(merge_window)
    return (
        assign_run_ids(
            block_runs, merge_window, crosses_edge & continues_run(merge_window)
        )
        .groupBy(*keys, "inner_block", "run", *same)
        .agg(*agg_exprs)
        .filter(meets_min_hours)
        .drop("inner_block", "run")
    )
