"""Approximate nearest-neighbour search for past days with similar radiation, across locations.

A k-d tree partitions past days into equally sized cells. Each target searches its
own cell first, which gives an upper bound on its neighbour distances. It then searches
only the cells that could improve on that bound by more than `SEARCH_SLACK_FACTOR`,
so every returned distance is within that factor of the true one (Arya
et al., JACM 1998). Only the tree, whose size is capped, is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger import settings
from sunledger.models.day_profiles import (
    PROFILE_HOURS,
    build_day_profiles,
    aggregate_profile,
)
from sunledger.operators.forecasts import (
    lead_days,
    get_latest_forecast,
    get_latest_snapshot_rows,
)
from sunledger.operators.history import current_history
from sunledger.operators.newest import top_n_per_key
from sunledger.sources.workspace import materialize

SEARCH_SLACK_FACTOR = 1.1
DAYS_PER_CELL = 1024
MAX_DEPTH = 15
SAMPLES_PER_CELL = 32
# Cells with more queries than this, or more days than the slice size, are split across tasks.
VISITS_PER_TASK = 4096
MAX_DISTANCES_PER_BATCH = 2**20

_MATCH_SCHEMA = "location string, date date, analog_location string, analog_date date, distance double"
_MATCH_ORDER = ["distance", "analog_date", "analog_location"]


def find_analog_days(
    forecast_hours: DataFrame, history_hours: DataFrame, count: int = 5
) -> DataFrame:
    """Find the `count` past days most similar to the day after each location's latest snapshot."""
    element = "solarradiation"
    next_day = get_latest_snapshot_rows(forecast_hours).filter(lead_days() == 1)
    targets = build_day_profiles(get_latest_forecast(next_day, [element]), element)
    past_days = build_day_profiles(current_history(history_hours, [element]), element)
    return find_nearest_days(targets, past_days, count)


def find_nearest_days(
    targets: DataFrame, days: DataFrame, count: int, days_per_cell: int = DAYS_PER_CELL
) -> DataFrame:
    """Rank the `count` nearest earlier `days` for each target. Expects one target per location."""
    # Keep only the earliest duplicates of a profile: they qualify whenever a later one would.
    days = materialize(
        top_n_per_key(days, ["profile"], ["date", "location"], count).drop("rank")
    )
    tree = CellTree.grow(days, days_per_cell)
    days = tree.assign(days)
    targets = materialize(tree.assign(targets))

    own_cell_ranked = top_n_per_key(
        _search_cells(targets, days, count), ["location"], _MATCH_ORDER, count
    )
    own_cell_matches = materialize(own_cell_ranked.drop("rank"))
    search_radius = F.when(
        F.count("*") == count, F.max("distance") / SEARCH_SLACK_FACTOR
    )
    bounded_targets = targets.join(
        own_cell_matches.groupBy("location").agg(search_radius.alias("reach")),
        "location",
        "left",
    )
    other_cell_matches = _search_cells(
        materialize(tree.other_visits(bounded_targets, days)), days, count
    )

    ranked = top_n_per_key(
        own_cell_matches.union(other_cell_matches), ["location"], _MATCH_ORDER, count
    )
    return ranked.select(
        "location", "rank", "date", "analog_location", "analog_date", "distance"
    )


@dataclass(frozen=True)
class CellTree:
    """A complete k-d tree whose leaves are cells. Node n has children 2n and 2n + 1."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def grow(cls, days: DataFrame, days_per_cell: int) -> CellTree:
        """Build the tree by median splits of a fixed-size sample per cell, used only for balance."""
        total_days = max(days.count(), 1)
        depth = min(max(ceil(log2(total_days / days_per_cell)), 0), MAX_DEPTH)
        num_cells = 2**depth
        sample = days.select("profile").sample(
            min(SAMPLES_PER_CELL * num_cells / total_days, 1.0), seed=0
        )

        axis = np.zeros(num_cells, int)
        cut = np.zeros(num_cells)
        node_points = {1: _profile_matrix(sample.toArrow())}
        for node in range(1, num_cells):
            points = node_points.pop(node)
            if len(points):
                axis[node] = points.var(axis=0).argmax()
                cut[node] = np.median(points[:, axis[node]])
            above = points[:, axis[node]] > cut[node]
            node_points[2 * node], node_points[2 * node + 1] = (
                points[~above],
                points[above],
            )
        return cls(depth, axis, cut)

    def assign(self, days: DataFrame) -> DataFrame:
        """Add a `cell` column with the leaf that contains each profile."""

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _profile_matrix(batch)
                nodes = np.ones(len(batch), np.int64)
                for _ in range(self.depth):
                    values = points[np.arange(len(points)), self.axis[nodes]]
                    nodes = 2 * nodes + (values > self.cut[nodes])
                yield batch.append_column("cell", pa.array(nodes))

        return days.mapInArrow(assign_cells, f"{days.schema.toDDL()}, cell bigint")

    def other_visits(self, targets: DataFrame, days: DataFrame) -> DataFrame:
        """Emit each target once per other cell that may hold an earlier day within `reach`."""
        low, high, first_day = self._extents(days)

        def expand_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            points = _profile_matrix(batch)
            dates = _epoch_days(batch)
            search_radius = batch["reach"].fill_null(np.inf).to_numpy()
            rows = np.arange(len(batch))
            nodes = np.ones(len(batch), np.int64)
            for _ in range(self.depth):
                rows = np.repeat(rows, 2)
                nodes = (2 * nodes[:, None] + [0, 1]).ravel()
                box_offsets = np.maximum(
                    low[nodes] - points[rows], points[rows] - high[nodes]
                ).clip(0)
                in_radius = np.linalg.norm(box_offsets, axis=1) < search_radius[rows]
                is_candidate = in_radius & (first_day[nodes] < dates[rows])
                rows = rows[is_candidate]
                nodes = nodes[is_candidate]
            is_other_cell = nodes != batch["cell"].to_numpy()[rows]
            queries = batch.drop_columns(["cell", "reach"]).take(rows[is_other_cell])
            return queries.append_column("cell", pa.array(nodes[is_other_cell]))

        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            step = MAX_DISTANCES_PER_BATCH >> self.depth
            for batch in batches:
                yield from (
                    expand_batch(batch.slice(start, step))
                    for start in range(0, len(batch), step)
                )

        return targets.mapInArrow(expand_batches, targets.drop("reach").schema)

    def _extents(self, days: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's lower and upper bounding box corners and its earliest date."""
        bounds = aggregate_profile("min").alias("min"), aggregate_profile("max").alias(
            "max"
        )
        cell_stats = (
            days.groupBy("cell").agg(*bounds, F.min("date").alias("date")).toArrow()
        )

        num_nodes = 2 ** (self.depth + 1)
        cells = cell_stats["cell"].to_numpy()
        low = np.full((num_nodes, PROFILE_HOURS), np.inf)
        high = np.full((num_nodes, PROFILE_HOURS), -np.inf)
        first_day = np.full(num_nodes, np.inf)
        low[cells], high[cells] = _profile_matrix(cell_stats, "min"), _profile_matrix(
            cell_stats, "max"
        )
        first_day[cells] = _epoch_days(cell_stats)
        for node in reversed(range(1, num_nodes // 2)):
            children = slice(2 * node, 2 * node + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
            first_day[node] = first_day[children].min()
        return low, high, first_day


def _search_cells(queries: DataFrame, days: DataFrame, count: int) -> DataFrame:
    """Find each query's `count` nearest earlier days in every partition of its cell."""
    row_limits = {
        "visit": VISITS_PER_TASK,
        "day": settings.get_slice_rows(days.sparkSession),
    }
    query_parts, day_parts = (
        df.groupBy("cell").agg(
            F.ceil(F.count("*") / row_limits[side]).alias(f"{side}_parts")
        )
        for side, df in (("visit", queries), ("day", days))
    )
    # Small enough to broadcast: at most one row per cell.
    part_counts = F.broadcast(query_parts.join(day_parts, "cell"))
    task = (F.col("visit_part") * F.col("day_parts") + F.col("day_part")).alias("task")

    def assign_tasks(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64("location", "date"), F.col(f"{side}_parts"))
        other_salts = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1))
        salted = rows.join(part_counts, "cell").withColumn(f"{side}_part", salt)
        return salted.withColumn(f"{other_side}_part", other_salts).select(
            *rows.columns, task
        )

    salted_queries = assign_tasks(queries, "visit", "day")
    salted_days = assign_tasks(days, "day", "visit")

    def find_neighbors(query_table: pa.Table, day_table: pa.Table) -> pa.Table:
        day_table = day_table.sort_by(
            [("date", "ascending"), ("location", "ascending")]
        )
        query_points = _profile_matrix(query_table)
        day_points = _profile_matrix(day_table)
        eligible_counts = np.searchsorted(
            _epoch_days(day_table), _epoch_days(query_table)
        )
        query_idx, day_idx = _nearest_neighbor_indices(
            query_points, day_points, eligible_counts, count
        )
        matches = day_table.take(day_idx)
        return (
            query_table.select(["location", "date"])
            .take(query_idx)
            .append_column("analog_location", matches["location"])
            .append_column("analog_date", matches["date"])
            .append_column(
                "distance",
                [np.linalg.norm(query_points[query_idx] - day_points[day_idx], axis=1)],
            )
        )

    cogrouped = salted_queries.groupBy("cell", "task").cogroup(
        salted_days.groupBy("cell", "task")
    )
    return cogrouped.applyInArrow(find_neighbors, _MATCH_SCHEMA)


def _nearest_neighbor_indices(
    queries: np.ndarray, candidates: np.ndarray, eligible_counts: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of query i and the `count` nearest of `candidates[:eligible_counts[i]]`."""
    count = min(count, len(candidates))
    neighbors = np.zeros((len(queries), count), int)
    squared_norms = (candidates**2).sum(axis=1)
    step = ceil(MAX_DISTANCES_PER_BATCH / max(len(candidates), 1))
    for start in range(0, len(queries) if count else 0, step):
        chunk = slice(start, start + step)
        scores = squared_norms - 2 * queries[chunk] @ candidates.T
        scores[np.arange(len(candidates)) >= eligible_counts[chunk, None]] = np.inf
        neighbors[chunk] = np.argpartition(scores, count - 1, axis=1)[:, :count]
    rows, columns = np.nonzero(neighbors < eligible_counts[:, None])
    return rows, neighbors[rows, columns]


def _profile_matrix(
    rows: pa.Table | pa.RecordBatch, column: str = "profile"
) -> np.ndarray:
    return pc.list_flatten(rows[column]).to_numpy().reshape(-1, PROFILE_HOURS)


def _epoch_days(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["date"].cast(pa.int32()).to_numpy()
