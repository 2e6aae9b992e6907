"""Merkle manifests: a single root digest against which every document can be verified.

Each source has a tree over its documents, and a top-level tree combines the sources' subroots.
Nodes are content-addressed, stored as records mapping a digest to its children, so each record
can be verified independently and identical subtrees are deduplicated. Proofs are not stored. A
leaf's `path` encodes its source's rank and its own rank, one digit per level, and proofs are
generated by traversing these paths from the root. Requests with a common path prefix share that
part of the traversal, so the root is visited once rather than once per request.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators.ordered import with_rank
from sunledger.operators.skew import salted_join
from sunledger.sources.arrow import create_small_dataframe
from sunledger.sources.workspace import (
    Materializer,
    scoped_materializer,
    materialize,
    write_table,
)

FANOUT = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_HEADER_SCHEMA = "root string, fanout int"
_PROOF_SCHEMA = "array<struct<position: int, siblings: array<string>>>"


@dataclass(frozen=True)
class Manifest:
    """A Merkle `root` (null for an empty dataset) and the tables that link it to each document.

    `nodes` has `digest`, `children` and the `count` of the node's occurrences in the trees.
    `leaves` has each document's `doc_id`, `leaf`, `subroot` and `path`.
    """

    root: str | None
    fanout: int
    nodes: DataFrame
    leaves: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        header, nodes, leaves = (
            spark.read.parquet(f"{folder}/{name}.parquet")
            for name in ("head", "nodes", "leaves")
        )
        return cls(*header.first(), nodes, leaves)


def leaf_digest() -> Column:
    """Return the SHA-256 of `LEAF_COLUMNS`, each as `<byte count>:<text>`, or `-` if null."""
    values = [F.col(name).cast("string") for name in LEAF_COLUMNS]
    prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in prefixed)), 256)


def build_manifest(docs: DataFrame, folder: str, fanout: int = FANOUT) -> Manifest:
    """Write the manifest of `docs` to a new folder. Texts are hashed in full and never shuffled.

    Each source's leaves are sorted by id. Until one node remains, each group of `fanout` digests
    is hashed into a parent, even a trailing group of one. Subroots are sorted bytewise by source.

    Null ids and the null source sort first. Every row becomes a leaf, including duplicates; rows
    with the same id are sorted by digest. Columns outside `LEAF_COLUMNS` are ignored.
    """
    if not 2 <= fanout <= 36:
        raise ValueError("The fanout must be from 2 to 36, to be written as one digit")
    spark = docs.sparkSession
    tree_key = F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")
    )
    with scoped_materializer() as materializer:
        hashed = docs.select(
            tree_key.alias("tree"), "doc_id", leaf_digest().alias("digest")
        )
        leaves = _rank_nodes(hashed, "doc_id", materializer)
        lower_nodes, subroots = _build_inner_nodes(leaves, fanout, materializer)
        source_roots = subroots.withColumnRenamed("tree", "source").withColumn(
            "tree", F.lit("")
        )
        sources = _rank_nodes(source_roots, "source", materializer)
        upper_nodes, roots = _build_inner_nodes(sources, fanout, materializer)
        root, height = roots.select("digest", "height").first() or (None, 0)

        branches = sources.select(
            F.col("source").alias("tree"),
            F.col("digest").alias("subroot"),
            _rank_to_path(F.lit(height), fanout).alias("branch"),
            "height",
        )
        joined = salted_join(leaves, branches, ["tree"], spread_by=["rank"])
        path = F.concat("branch", _rank_to_path(F.col("height"), fanout)).alias("path")
        entries = joined.select(
            "doc_id", F.col("digest").alias("leaf"), "subroot", path
        )
        write_table(entries, f"{folder}/leaves.parquet")
        nodes = lower_nodes.union(upper_nodes).groupBy("digest", "children").count()
        write_table(nodes, f"{folder}/nodes.parquet")
    write_table(
        create_small_dataframe(spark, [(root, fanout)], _HEADER_SCHEMA),
        f"{folder}/head.parquet",
    )
    return Manifest.read(spark, folder)


def generate_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add the inclusion `proof` for the leaf at each row's `path`, or null if the path is null.

    A proof has one step per level from the leaf to the root: the node's `position` under its
    parent and the digests of its `siblings`. The proof for a single-leaf dataset has no steps.
    """
    rows = requests.select(
        F.struct("*").alias("request"), _parent_path(F.col("path")).alias("parent")
    )
    visited = _traverse_to_targets(
        manifest, rows.select(F.col("parent").alias("path")).dropna().distinct()
    )
    joined = salted_join(
        rows, visited.withColumnRenamed("path", "parent"), ["parent"], "left"
    )
    path = F.col("request.path")
    top_down_steps = F.array_append(
        "steps", _proof_step(_child_position(path, manifest.fanout))
    )
    proof = F.when(path == "", F.array().cast(_PROOF_SCHEMA)).otherwise(
        F.reverse(top_down_steps)
    )
    return joined.select(
        F.col("request").withField("proof", proof).alias("row")
    ).select("row.*")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its proof."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return _hash_digests(F.array_insert(step.siblings, step.position + 1, digest))

    return F.aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all siblings in a proof, level by level and left to right."""
    return _hash_digests(F.flatten(proof["siblings"]))


def audit(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify the current documents against a previously built manifest.

    Returns one row per input row: `doc_id`, the recorded `leaf`, `subroot`, `root` and `proof`,
    the `folded_root` recomputed from the document, and whether it matches the root (`verified`).
    If an id has several leaves, the first with a matching digest is used, or else the first. Ids
    missing from the manifest get nulls and are not verified. Null ids are treated like any other.
    """
    # Wrap the id in a struct to make the join null-safe.
    id_key = F.struct("doc_id").alias("id")
    recorded = manifest.leaves.select(id_key, "leaf", "subroot", "path")
    first_entry = F.min(F.struct("path", "leaf", "subroot"))
    first_by_id = recorded.groupBy("id").agg(first_entry.alias("same_id"))
    first_by_digest = recorded.groupBy(F.col("leaf").alias("shown")).agg(
        first_entry.alias("same_leaf")
    )
    with scoped_materializer() as materializer:
        current = materializer(
            docs.select(id_key, leaf_digest().alias("shown"), _unique_row_id())
        )
        id_counts = current.groupBy("id").count()
        matched = salted_join(current, first_by_digest, ["shown"], "left", ["row"])
        matched = salted_join(matched, first_by_id, ["id"], "left", ["row"], id_counts)
        entry = F.coalesce("same_leaf", "same_id")
        resolved = matched.withColumn("entry", entry)
        requests = materialize(resolved.select("id.*", "shown", "entry.*"))

    root = F.lit(manifest.root).cast("string")
    computed_root = compute_root_from_proof(F.col("shown"), F.col("proof")).alias(
        "folded_root"
    )
    return (
        generate_proofs(manifest, requests)
        .select("doc_id", "leaf", "subroot", root.alias("root"), "proof", computed_root)
        .withColumn("verified", F.coalesce(F.col("folded_root") == root, F.lit(False)))
    )


def find_missing_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Find ids with fewer rows in `docs` than in the manifest, which proofs cannot detect.

    Returns one row per such id: `doc_id`, the `leaf` and `subroot` of its first recorded row, and
    `n_missing`. Null ids are treated like any other. Only `doc_id` is read from `docs`.
    """
    id_key = F.struct("doc_id").alias("id")
    recorded = manifest.leaves.groupBy(id_key).agg(
        F.count("*").alias("recorded"),
        F.min(F.struct("path", "leaf", "subroot")).alias("first"),
    )
    n_missing = (F.col("recorded") - F.zeroifnull("count")).alias("n_missing")
    return (
        recorded.join(docs.groupBy(id_key).count(), "id", "left")
        .select("id.doc_id", "first.leaf", "first.subroot", n_missing)
        .filter("n_missing > 0")
    )


def _hash_digests(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _unique_row_id() -> Column:
    """Return an id that distinguishes duplicate rows. Nondeterministic: materialize before use."""
    return F.monotonically_increasing_id().alias("row")


def _rank_to_path(height: Column, fanout: int) -> Column:
    return F.lpad(F.conv(F.col("rank").cast("string"), 10, fanout), height, F.lit("0"))


def _parent_path(path: Column) -> Column:
    return F.left(path, F.length(path) - 1)


def _child_position(path: Column, fanout: int) -> Column:
    return F.conv(F.right(path, F.lit(1)), fanout, 10).cast("int")


def _proof_step(position: Column) -> Column:
    """Build the proof step for the child at `position`: its position and its siblings' digests."""
    siblings = F.filter("children", lambda _, index: index != position)
    return F.struct(position.alias("position"), siblings.alias("siblings"))


def _rank_nodes(
    nodes: DataFrame, order_by: str, materializer: Materializer
) -> DataFrame:
    """Add each node's zero-based `rank` within its `tree`."""
    with_row_id = materializer(nodes.select("*", _unique_row_id()))
    with_sort_key = with_row_id.withColumn("order", F.struct(order_by, "digest", "row"))
    return materializer(
        with_rank(with_sort_key, ["tree"], "order").drop("order", "row")
    )


def _build_inner_nodes(
    level: DataFrame, fanout: int, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the inner nodes above a ranked level, and each tree's root `digest` and `height`."""
    nodes, roots = [], []
    # Ranks are contiguous, so if the first group has only one node, that node is the tree's root.
    is_root = (F.col("rank") == 0) & (F.size("children") == 1)
    sorted_digests = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
    for height in count():
        groups = materializer(
            level.groupBy("tree", F.expr(f"rank div {fanout}").alias("run"))
            .agg(sorted_digests.alias("children"))
            .select("tree", F.col("run").alias("rank"), "children")
            .withColumn("digest", _hash_digests(F.col("children")))
        )
        level_roots = groups.filter(is_root).select(
            "tree", F.col("children")[0].alias("digest")
        )
        roots.append(level_roots.withColumn("height", F.lit(height)))
        level = groups.filter(~is_root)
        nodes.append(level.select("digest", "children"))
        if level.isEmpty():
            return reduce(DataFrame.union, nodes), reduce(DataFrame.union, roots)


def _traverse_to_targets(manifest: Manifest, targets: DataFrame) -> DataFrame:
    """Return the `path`, `children` and proof `steps` of each node from the root to `targets`."""
    path = F.col("path")
    root_level = manifest.nodes.filter(F.col("digest") == F.lit(manifest.root)).select(
        F.lit("").alias("path"),
        "children",
        F.array().cast(_PROOF_SCHEMA).alias("steps"),
    )
    levels = [materialize(root_level)]
    with scoped_materializer() as materializer:
        prefixes = F.transform(
            F.sequence(F.lit(0), F.length(path)), lambda n: F.left(path, n)
        )
        prefix_paths = materializer(
            targets.select(F.explode(prefixes).alias("path")).distinct()
        )
        position = _child_position(path, manifest.fanout)
        for depth in range(
            1, 1 + (prefix_paths.agg(F.max(F.length(path))).first()[0] or 0)
        ):
            frontier = (
                prefix_paths.filter(F.length(path) == depth)
                .withColumn("parent", _parent_path(path))
                .join(levels[-1].withColumnRenamed("path", "parent"), "parent")
                .select(
                    path,
                    F.get("children", position).alias("digest"),
                    F.array_append("steps", _proof_step(position)).alias("steps"),
                )
            )
            expanded = salted_join(
                frontier,
                manifest.nodes,
                ["digest"],
                spread_by=["path"],
                counts=manifest.nodes,
            )
            levels.append(materialize(expanded.select(*root_level.columns)))
    return reduce(DataFrame.union, levels)
