"""Cluster near duplicates from LSH buckets without materializing the candidate pairs.

1. Exact duplicates are collapsed into one node, so they add no further cost.
2. Only node ids are shuffled by bucket. Each shared bucket is identified by its leader,
   the lowest node that has it as its primary bucket.
3. Buckets with the same leader form a group. Similar nodes share many buckets but few leaders,
   so a payload is shuffled about once rather than once per bucket, and groups never merge
   transitively.
4. In a large group, each node is first compared with a centre: the leader, or the consensus of
   the leader and a few more anchors. Nodes within half the distance threshold form the core. By
   the triangle inequality the core is a clique, so its edges are counted with an aggregation,
   which avoids pairwise comparison of large sets of near duplicates.
5. For the remaining pairs, a group is partitioned into blocks, and each pair of blocks is a tile
   of bounded size. A candidate pair is verified exactly once, under its lowest shared leader.
6. A tile emits one row per matched node: its edge count and an edge of a spanning forest.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.batches import Batches, group_offsets, rebatch_by_group
from sunledger.operators.components import connected_components
from sunledger.operators.skew import salted_join
from sunledger.sources.workspace import Materializer, scoped_materializer, materialize

HASHED_ROWS_SCHEMA = (
    "id long, row_key binary, digest binary, size long, buckets array<long>"
)
BLOCK_ROWS = 512
BLOCK_BYTES = 2 << 20
# Tightens the core threshold so that floating-point rounding cannot produce a false match.
CORE_MARGIN = 1e-9

_TILE_KEYS = ["leader", "low_block", "high_block"]
_NO_LEADER = np.iinfo(np.int64).max
_NO_CORE = -1

PairPredicate = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CandidateVerifier:
    """Verifies candidate pairs in tiles, for `tables` hash tables with `probes` buckets per row each.

    A row's first bucket in a table is its primary bucket. Two rows are candidates if either probes
    the other's primary bucket. `similar(payloads, left, right)` compares the rows `left` with the
    rows `right` of an Arrow array exactly and returns a boolean matrix.

    `close(payloads, rows, anchors)` returns a single boolean column, comparing each row with the
    centre of the leader and about `more_anchors` other anchors. Edge counts and clusters are exact
    if any two rows close to the same centre are similar. When the leader is the only anchor,
    exact clusters require only that `close` implies `similar`.
    """

    tables: int
    probes: int
    similar: PairPredicate
    close: PairPredicate
    more_anchors: int = 0

    def cores(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        return _map_tiles(batches, self._tile_core, ["node", "copies", "core"])

    def links(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        return _map_tiles(batches, self._tile_links, ["node", "links", "root"])

    def _tile_core(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return the id, row count and leader of each node that is close to the tile's anchors."""
        node, copies, leader = (
            tile[name].to_numpy() for name in ("node", "copies", "leader")
        )
        block, high_block, core = (
            tile[name].to_numpy() for name in ("block", "high_block", "core")
        )
        # Anchors are replicated to every tile of their group, so evaluate them only with block 0.
        indices = np.flatnonzero(
            (np.maximum(block, 0) == high_block) & (core == leader)
        )
        if len(indices):
            indices = indices[
                self.close(tile["payload"], indices, np.flatnonzero(block < 0))[:, 0]
            ]
        return np.stack([node, copies, leader])[:, indices]

    def _tile_links(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return the id, edge count and component root of each node with a match in the tile."""
        leader, low_block, high_block = (tile[key][0].as_py() for key in _TILE_KEYS)
        block, node, copies = (
            tile[name].to_numpy() for name in ("block", "node", "copies")
        )
        left = np.flatnonzero(block == low_block)
        right = np.flatnonzero(block == high_block)
        is_candidate = (
            self._lowest_shared_leader(tile["meetings"], left, right) == leader
        )
        core = tile["core"].fill_null(_NO_CORE).to_numpy()
        is_candidate &= (core[left, None] != core[right]) | (core[right] == _NO_CORE)
        if low_block == high_block:
            is_candidate &= left[:, None] < right
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        if not left_mask.any():
            return np.empty((3, 0), np.int64)
        left, right = left[left_mask], right[right_mask]
        a, b = np.nonzero(
            is_candidate[left_mask][:, right_mask]
            & self.similar(tile["payload"], left, right)
        )
        a, b = left[a], right[b]
        edge_counts = np.bincount(a, copies[b], len(tile)) + np.bincount(
            b, copies[a], len(tile)
        )
        result = np.stack(
            [
                node,
                edge_counts.astype(np.int64),
                _local_connected_components(node, a, b),
            ]
        )
        return result[:, edge_counts > 0]

    def _lowest_shared_leader(
        self, slot_leaders: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        slot, leader = (field.to_numpy() for field in slot_leaders.flatten().flatten())
        row_index = np.repeat(
            np.arange(len(slot_leaders)), pc.list_value_length(slot_leaders).to_numpy()
        )
        leaders = np.full((self.tables, self.probes, len(slot_leaders)), _NO_LEADER)
        leaders[slot // self.probes, slot % self.probes, row_index] = leader

        def lowest_probed_leader(
            targets: np.ndarray, queries: np.ndarray
        ) -> np.ndarray:
            primary = targets[:, 0, :, None]
            is_probed = (primary[:, None] == queries[:, :, None, :]).any(axis=1)
            return np.broadcast_to(primary, is_probed.shape).min(
                0, where=is_probed, initial=_NO_LEADER
            )

        left_leaders = leaders.take(left, axis=2)
        right_leaders = leaders.take(right, axis=2)
        lowest = lowest_probed_leader(left_leaders, right_leaders)
        return (
            lowest
            if self.probes == 1
            else np.minimum(lowest, lowest_probed_leader(right_leaders, left_leaders).T)
        )


def cluster_duplicates(
    hashed_df: DataFrame,
    payloads: DataFrame,
    verifier: CandidateVerifier,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `id`, `n_links`, `class_id`, `row_key` and `first_key` for each row of `hashed_df`.

    `hashed_df` follows `HASHED_ROWS_SCHEMA`. Rows with equal digests always match, and rows with
    a null digest never do. `payloads` has `row_key` and `payload`. `class_id` and `first_key`
    are the id and row key of the cluster's first row, ordered by id.
    """
    with scoped_materializer() as materializer:
        rows = materializer(hashed_df)
        nodes = materializer(_build_nodes(rows))
        members = _find_bucket_members(nodes, verifier.probes, materializer)
        payloads = payloads.dropDuplicates(["row_key"])
        cores = materializer(
            _assign_cores(members, payloads, verifier, block_rows, materializer)
        )
        members = materializer(members.join(cores.drop("copies"), "node", "left"))
        verified_edges = _verify_candidate_pairs(
            members, payloads, verifier, block_rows
        )
        edges = materializer(verified_edges.unionByName(_build_core_edges(cores)))
        return materialize(
            _join_labels_to_rows(rows, _label_components(nodes, edges, materializer))
        )


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Build one node per digest. Node ids are non-deterministic, so materialize before use."""
    sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "row_key")
    return (
        rows.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
            F.max("size").alias("size"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_bucket_members(
    nodes: DataFrame, probes: int, materializer: Materializer
) -> DataFrame:
    """Return the nodes that share a bucket, with each shared `slot` and its leader in `meetings`."""
    entries = nodes.select("node", F.posexplode("buckets").alias("slot", "bucket"))
    primary_node = F.when(F.col("slot") % probes == 0, F.col("node"))
    buckets = entries.groupBy("bucket").agg(
        F.min(primary_node).alias("leader"), F.count("*").alias("count")
    )
    shared_buckets = materializer(buckets.filter("count > 1 AND leader IS NOT NULL"))
    return materializer(
        salted_join(
            entries, shared_buckets.drop("count"), ["bucket"], counts=shared_buckets
        )
        .groupBy("node")
        .agg(F.collect_list(F.struct("slot", "leader")).alias("meetings"))
        .join(nodes.select("node", "first.row_key", "copies", "size"), "node")
    )


def _assign_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per member and group, with the member's `block` in that group.

    A group's largest core is hashed into `n_core_blocks` blocks, numbered down from -1, and its
    other members into `n_blocks`, numbered up from 0. Groups that are a single core are dropped.
    """

    def count_blocks(rows: Column, size: Column) -> Column:
        return F.least(F.ceil(F.greatest(rows / block_rows, size / BLOCK_BYTES)), rows)

    memberships = members.withColumn(
        "leader", F.explode(F.array_distinct("meetings.leader"))
    )
    largest_core = F.max(F.when(F.isnotnull("core"), F.struct("count", "size", "core")))
    core_rows = F.zeroifnull("largest.count")
    core_size = F.zeroifnull("largest.size")
    group_stats = (
        memberships.groupBy("leader", "core")
        .agg(F.count("*").alias("count"), F.sum("size").alias("size"))
        .groupBy("leader")
        .agg(
            F.sum("count").alias("count"),
            F.sum("size").alias("size"),
            largest_core.alias("largest"),
        )
    )
    layouts = group_stats.select(
        "leader",
        F.col("count").alias("n_members"),
        F.col("largest.core").alias("largest_core"),
        count_blocks(core_rows, core_size).alias("n_core_blocks"),
        count_blocks(F.col("count") - core_rows, F.col("size") - core_size).alias(
            "n_blocks"
        ),
    ).filter("n_blocks > 0")
    row_hash = F.xxhash64("row_key")
    in_core = F.col("core") == F.col("largest_core")
    block = F.when(in_core, -1 - F.pmod(row_hash, "n_core_blocks")).otherwise(
        F.pmod(row_hash, "n_blocks")
    )
    joined_df = salted_join(
        memberships, layouts, ["leader"], spread_by=["node"], counts=group_stats
    )
    return joined_df.withColumn("block", block)


def _assign_cores(
    members: DataFrame,
    payloads: DataFrame,
    verifier: CandidateVerifier,
    block_rows: int,
    materializer: Materializer,
) -> DataFrame:
    """Return each `node` close to the centre of its lowest large group, with that leader as `core`."""
    blocks = _assign_blocks(
        members.withColumn("core", F.lit(None).cast("long")), block_rows
    )
    is_leader = F.col("node") == F.col("leader")
    # Sample anchors from a single block so that a tile never exceeds two blocks of data.
    sample_bucket = F.pmod(F.hash("row_key"), F.expr("n_members div n_blocks"))
    is_anchor = is_leader | (
        (F.col("block") == 0) & (sample_bucket < verifier.more_anchors)
    )
    # With two blocks or fewer, core detection shuffles more payloads than it saves.
    candidates = materializer(
        blocks.filter("n_blocks > 2")
        .withColumn("core", F.min("leader").over(Window.partitionBy("node")))
        .filter(is_leader | (F.col("leader") == F.col("core")))
        .withColumn("block", F.when(is_anchor, -1).otherwise(F.col("block")))
    )
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    partners = F.when(F.col("block") < 0, all_blocks).otherwise(F.array(F.lit(-1)))
    tiles = _tiles(
        candidates, payloads.join(candidates, "row_key", "left_semi"), partners
    )
    return tiles.mapInArrow(verifier.cores, "node long, copies long, core long")


def _build_core_edges(cores: DataFrame) -> DataFrame:
    """Return each node's edge count within its core and an edge to the core's lowest node."""
    core_stats = cores.groupBy("core").agg(
        F.count("*").alias("count"),
        F.sum("copies").alias("rows"),
        F.min("node").alias("root"),
    )
    joined_df = salted_join(
        cores, core_stats, ["core"], spread_by=["node"], counts=core_stats
    )
    return joined_df.selectExpr("node", "rows - copies AS links", "root")


def _verify_candidate_pairs(
    members: DataFrame,
    payloads: DataFrame,
    verifier: CandidateVerifier,
    block_rows: int,
) -> DataFrame:
    """Verify all candidate pairs whose nodes are not in the same core."""
    min_block = F.when(F.col("block") < 0, 0).otherwise(-F.col("n_core_blocks"))
    partners = F.sequence(min_block, F.col("n_blocks") - 1)
    tiles = _tiles(_assign_blocks(members, block_rows), payloads, partners)
    return tiles.mapInArrow(verifier.links, "node long, links long, root long")


def _tiles(blocks: DataFrame, payloads: DataFrame, partners: Column) -> DataFrame:
    """Join each row to its payload and replicate it to one tile per block in `partners`."""
    return (
        blocks.join(payloads, "row_key")
        .withColumn("other", F.explode(partners))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .select(*_TILE_KEYS, "block", "node", "copies", "core", "meetings", "payload")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )


def _map_tiles(
    batches: Batches,
    process_tile: Callable[[pa.RecordBatch], np.ndarray],
    names: list[str],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        bounds = pairwise(group_offsets(batch, _TILE_KEYS))
        columns = np.hstack(
            [process_tile(batch.slice(start, end - start)) for start, end in bounds]
        )
        yield pa.record_batch(list(np.ascontiguousarray(columns)), names)


def _local_connected_components(
    node: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest id in its component, given edges between indices `a` and `b`."""
    labels = node.copy()
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
    return labels


def _label_components(
    nodes: DataFrame, edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the row `count`, `n_links` and cluster's `first` row for each digest with a match."""
    components = connected_components(
        edges.selectExpr("node AS a", "root AS b"), materializer
    )
    edge_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    matched_nodes = materializer(
        components.join(edge_counts, "node").join(nodes.select("node", "first"), "node")
    )
    clusters = matched_nodes.groupBy("component").agg(
        F.min("first").alias("class_first"), F.count("*").alias("count")
    )
    labeled_nodes = salted_join(
        matched_nodes.drop("first"),
        clusters.drop("count"),
        ["component"],
        counts=clusters,
    )
    labels = nodes.join(labeled_nodes, "node", "left").select(
        "digest",
        F.col("copies").alias("count"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("class_first", "first").alias("first"),
    )
    return materializer(labels.filter("n_links > 0"))


def _join_labels_to_rows(rows: DataFrame, labels: DataFrame) -> DataFrame:
    # Use the row key as the join key for null digests: it matches nothing and avoids skew.
    keyed_df = rows.select(
        "id", "row_key", F.coalesce("digest", "row_key").alias("digest")
    )
    return salted_join(
        keyed_df, labels, ["digest"], "left", ["row_key"], counts=labels
    ).select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first.id", "id").alias("class_id"),
        "row_key",
        F.coalesce("first.row_key", "row_key").alias("first_key"),
    )
