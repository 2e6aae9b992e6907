"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.skew import salted_join
from sunledger.sources.workspace import Materializer, materialize


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with its `component`'s representative node.

    Each iteration merges every node into the lowest-hash node known to be reachable
    from it, considering at least its direct neighbours. Rehashing shrinks the graph by
    a constant factor per iteration regardless of topology, so even a long chain
    converges in O(log n) iterations. Nodes with only self-loops are excluded.
    The result depends on the intermediate DataFrames persisted by `materializer`.
    """
    label_mappings = []
    edges = materializer(_normalize_edges(edges))
    for iteration in count():
        if edges.isEmpty():
            break
        mapping = materializer(_min_reachable_labels(edges, iteration))
        label_mappings.append(mapping)
        edges = materializer(
            _normalize_edges(relabel(relabel(edges, "a", mapping), "b", mapping))
        )

    if not label_mappings:
        return edges.toDF("node", "component")
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = relabel(mapping, "component", labels)
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("new_label")
    )
    return (
        salted_join(df, lookup, [column], "left")
        .withColumn(column, F.coalesce("new_label", column))
        .select(*df.columns)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _min_reachable_labels(edges: DataFrame, iteration: int) -> DataFrame:
    hashed = edges.withColumns(
        {f"hash_{end}": F.xxhash64(F.lit(iteration), end) for end in "ab"}
    )
    node_type = dict(edges.dtypes)["a"]
    batch_labels = hashed.mapInArrow(
        partial(map, _contract_batch),
        f"node {node_type}, hash bigint, component {node_type}",
    )
    min_hash_label = F.min(F.struct("hash", "component"))["component"]
    return batch_labels.groupBy("node").agg(min_hash_label.alias("component"))


def _contract_batch(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run union-find on one batch of edges, which saves iterations without adding a shuffle."""
    parents = {}

    def find_root(node: tuple) -> tuple:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    columns = edges.to_pydict()
    for a, b in zip(
        zip(columns["hash_a"], columns["a"]), zip(columns["hash_b"], columns["b"])
    ):
        min_root, max_root = sorted([find_root(a), find_root(b)])
        parents[max_root] = min_root

    node_type = edges["a"].type
    hashes, components = zip(*map(find_root, parents))
    return pa.record_batch(
        {
            "node": pa.array([node_id for _, node_id in parents], node_type),
            "hash": pa.array(hashes, pa.int64()),
            "component": pa.array(components, node_type),
        }
    )
