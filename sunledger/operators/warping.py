"""Detect and correct temporary clock offsets, such as a logger missing a DST change.

Uses time warping over a bounded range of lags, in daily steps. Spark aggregates the hours to one
row of costs per location and day, so a task holds a location's daily costs, never its hourly rows.
The minimum-cost path penalises each lag change, so a single cloudy day cannot trigger one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.alignment import MAX_SHIFT, join_lagged_pairs
from sunledger.operators.history import HOUR_KEY
from sunledger.operators.newest import latest_per_key
from sunledger.operators.skew import salted_join

# Lag change penalty in Wh/m^2: roughly the error of two or three clear days offset by one hour.
CHANGE_COST = 3000.0

_SHIFT_SEGMENT_SCHEMA = (
    "location string, first_day date, last_day date, shift_hours int, hours long,"
    " radiation_gap double, unshifted_gap double"
)


def find_shift_segments(
    history: DataFrame,
    forecast: DataFrame,
    max_shift: int = MAX_SHIFT,
    change_cost: float = CHANGE_COST,
) -> DataFrame:
    """Split each location's days into segments, each with the `shift_hours` to add to history.

    Both inputs must be unique on `location` and `ts`. Only `hours` with a forecast at every lag
    are compared, so no lag is favoured for having fewer matches. `first_day` and `last_day` bound
    the segment's days with such hours, in unshifted history time; a location with none has no
    segments. `radiation_gap` is the mean absolute error with the shift, `unshifted_gap` without.
    """

    def segment_days(days: pa.Table) -> pa.Table:
        days = days.sort_by("date")
        costs = (
            days["gaps"].combine_chunks().flatten().to_numpy().reshape(len(days), -1)
        )
        lags = find_min_cost_path(costs, change_cost)
        starts = np.flatnonzero(np.diff(lags, prepend=-1))
        hour_counts = np.add.reduceat(days["hours"].to_numpy(), starts)
        return pa.table(
            {
                "location": days["location"].take(starts),
                "first_day": days["date"].take(starts),
                "last_day": days["date"].take(np.append(starts[1:], len(days)) - 1),
                "shift_hours": (lags[starts] - max_shift).astype(np.int32),
                "hours": hour_counts,
                "radiation_gap": np.add.reduceat(
                    costs[np.arange(len(days)), lags], starts
                )
                / hour_counts,
                "unshifted_gap": np.add.reduceat(costs[:, max_shift], starts)
                / hour_counts,
            }
        )

    daily_costs = _daily_differences_by_shift(history, forecast, max_shift)
    return daily_costs.groupBy("location").applyInArrow(
        segment_days, _SHIFT_SEGMENT_SCHEMA
    )


def find_min_cost_path(costs: np.ndarray, change_cost: float) -> np.ndarray:
    """Return the column for each row of `costs` on the Viterbi path, penalising column changes.

    The initial state is the middle column (zero shift), so starting elsewhere counts as a change.
    Ties favour staying in the same column, then the column nearest the middle.
    """
    columns = np.arange(costs.shape[1])
    tie_order = np.argsort(np.abs(columns - len(columns) // 2), kind="stable")
    path_costs = np.where(columns == tie_order[0], 0.0, np.inf)
    backpointers = np.empty(costs.shape, np.int64)
    for day, day_costs in enumerate(costs):
        best = tie_order[path_costs[tie_order].argmin()]
        backpointers[day] = np.where(
            path_costs <= path_costs[best] + change_cost, columns, best
        )
        path_costs = np.minimum(path_costs, path_costs[best] + change_cost) + day_costs

    path = np.empty(len(costs), np.int64)
    column = tie_order[path_costs[tie_order].argmin()]
    for day in reversed(range(len(costs))):
        path[day], column = column, backpointers[day, column]
    return path


def apply_shift_segments(history: DataFrame, segments: DataFrame) -> DataFrame:
    """Shift `history` timestamps to align with the forecasts. Both inputs should be materialized.

    Only days within a segment are shifted, since the offset is unknown outside it. If two rows
    end up on the same hour, the one with the later original timestamp is kept.
    """
    segment_list = F.collect_list(
        F.struct("first_day", "last_day", "shift_hours")
    ).alias("_spells")
    nonzero_segments = (
        segments.filter("shift_hours != 0").groupBy("location").agg(segment_list)
    )
    joined = salted_join(
        history, nonzero_segments, ["location"], "left", spread_by=["ts"]
    )
    matching_segments = F.filter(
        "_spells", lambda seg: F.to_date("ts").between(seg.first_day, seg.last_day)
    )
    shift = F.zeroifnull(F.get(matching_segments, 0).shift_hours)
    shifted = joined.filter(F.isnotnull("_spells")).withColumns(
        {"_logged": F.col("ts"), "ts": F.timestamp_add("HOUR", shift, "ts")}
    )
    deduplicated = latest_per_key(shifted, HOUR_KEY, ["_logged"]).select(
        *history.columns
    )
    return deduplicated.union(
        joined.filter(F.isnull("_spells")).select(*history.columns)
    )


def _daily_differences_by_shift(
    history: DataFrame, forecast: DataFrame, max_shift: int
) -> DataFrame:
    """Count compared `hours` and sum absolute errors by lag (`gaps`) per `location` and `date`."""
    lags = range(2 * max_shift + 1)
    abs_error = F.abs(
        F.col("seen.solarradiation") - F.col("told.solarradiation")
    ).alias("gap")
    errors_by_lag = F.sort_array(F.collect_list(F.struct("shift_hours", abs_error)))[
        "gap"
    ]
    error_sums = F.array(*(F.sum(F.col("gaps")[lag]) for lag in lags))
    return (
        join_lagged_pairs(history, forecast, ["solarradiation"], max_shift)
        # Including the join keys in the grouping keys avoids shuffling the pairs.
        .groupBy("location", "band", "seen.ts")
        .agg(errors_by_lag.alias("gaps"))
        .filter(F.size("gaps") == len(lags))
        .groupBy("location", F.to_date("ts").alias("date"))
        .agg(F.count("*").alias("hours"), error_sums.alias("gaps"))
    )
