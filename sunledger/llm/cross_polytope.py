"""Near-duplicate embedding detection with multiprobe cross-polytope LSH (Andoni et al., 2015)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.batches import Batches, matrix_to_list_array, mix64
from sunledger.llm.buckets import (
    BLOCK_ROWS,
    CORE_MARGIN,
    HASHED_ROWS_SCHEMA,
    CandidateVerifier,
    cluster_duplicates,
)
from sunledger.llm.corpus import row_key

# Pad vectors to this width: in fewer dimensions, sign flips yield too few distinct rotations.
_MIN_WIDTH = 32
# With this many buckets per vector, most probes have no false collisions and shuffle no vectors.
_BUCKETS_PER_VECTOR = 128
_COMPONENTS_PER_STEP = 1 << 16
_TRIAL_PAIRS = 2048
_TRIAL_COMPONENTS = 1 << 20


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH family of `tables` hash tables, keyed by the nearest signed axis after each rotation."""

    width: int
    rotations: int
    tables: int
    probes: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls,
        n_vectors: int,
        dimensions: int,
        threshold: float,
        recall: float,
        probes: int,
    ) -> CrossPolytopeLSH:
        """Choose the key length for sparse buckets and the table count for `recall` at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < probes <= _MIN_WIDTH):
            raise ValueError(
                f"Need 0 < threshold <= 1, 0 < recall < 1, 0 < probes <= {_MIN_WIDTH}"
            )
        width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        rotations = math.ceil(
            math.log(max(n_vectors, 1) * _BUCKETS_PER_VECTOR, 2 * width)
        )
        single_table = cls(width, rotations, 1, probes)
        collision_prob = np.clip(
            single_table._meeting_chance(threshold), 1 / _TRIAL_PAIRS, recall
        )
        return replace(
            single_table,
            tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return, per vector and table, the primary bucket and then the likeliest neighbour buckets."""
        return np.hstack([self._probe(vectors, table) for table in range(self.tables)])

    def _probe(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return one table's best probes, ranked by the sum of squared gaps to the nearest axes."""
        n = len(vectors)
        keys = mix64(np.full((n, 1), table))
        costs = np.zeros((n, 1), np.float32)
        for rotation in range(self.rotations):
            rotated = random_rotation(
                vectors, np.random.default_rng([self.seed, table, rotation])
            )
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            projections = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (projections < 0)).astype(np.uint64)
            squared_gaps = (np.abs(projections[:, :1]) - np.abs(projections)) ** 2
            costs = (costs[:, :, None] + squared_gaps[:, None, :]).reshape(n, -1)
            keys = (keys[:, :, None] ^ vertices[:, None, :]).reshape(n, -1)
            best_probes = np.argsort(costs, axis=1)[:, : self.probes]
            costs = np.take_along_axis(costs, best_probes, axis=1)
            keys = mix64(np.take_along_axis(keys, best_probes, axis=1))
        return keys.astype(np.int64)

    def _meeting_chance(self, cosine: float) -> float:
        """Estimate the single-table collision probability of random pairs at this cosine."""
        rng = np.random.default_rng(self.seed)
        batch_size = int(np.clip(_TRIAL_COMPONENTS // self.width, 1, _TRIAL_PAIRS))
        trials = (
            rng.normal(size=(2, batch_size, self.width))
            for _ in range(_TRIAL_PAIRS // batch_size)
        )
        return np.mean([self._share_meeting(*trial, cosine) for trial in trials])

    def _share_meeting(
        self, base: np.ndarray, noise: np.ndarray, cosine: float
    ) -> float:
        base = _l2_normalize(base)
        orthogonal = _l2_normalize(
            noise - base * np.sum(base * noise, axis=1, keepdims=True)
        )
        perturbed = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        base_keys = self._probe(base, 0)
        perturbed_keys = self._probe(perturbed, 0)
        return np.mean(
            (
                (base_keys == perturbed_keys[:, :1])
                | (perturbed_keys == base_keys[:, :1])
            ).any(axis=1)
        )


def random_rotation(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply a pseudo-random rotation: three rounds of sign flips and fast Hadamard transforms."""
    n, width = vectors.shape
    columns = np.array(vectors.T, np.float32, order="C")
    for signs in rng.choice(np.float32([-1, 1]), (3, width, 1)):
        columns *= signs / np.float32(math.sqrt(width))
        for level in range(width.bit_length() - 1):
            halves = columns.reshape(-1, 2, n << level)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return np.ascontiguousarray(columns.T)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    probes: int = 8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster the rows (`vec_id`, `embedding`) whose cosine similarity is at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (number of direct matches), `component_id`
    (lowest id in the connected component) and `kept` (whether the row has that id). Every match
    is verified in double precision, directly or through a third vector very close to both.
    A pair exactly at the threshold is found with probability `recall` regardless of table size,
    and more similar pairs with higher probability.

    Vectors that are null, empty, all zeros or have a null or non-finite element never match.
    Shorter vectors are zero-padded, so the longest valid vector determines the per-vector cost.
    Duplicate rows match each other. Null and duplicate ids are treated like any other; if all
    ids in a component are null, one vector is kept. Empty input produces empty output.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_embedding = F.when(
        is_finite & F.exists("embedding", lambda x: x != 0), F.col("embedding")
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), valid_embedding.alias("payload")
    ).withColumn("row_key", row_key("id", "payload"))
    n_vectors, dimensions = vectors.agg(
        F.count("*"), F.max(F.array_size("payload"))
    ).first()
    family = CrossPolytopeLSH.for_recall(
        n_vectors, dimensions or 1, threshold, recall, probes
    )
    is_similar = partial(
        _meets_cosine_threshold, width=family.width, threshold=threshold
    )
    core_threshold = math.cos(math.acos(threshold) / 2) + CORE_MARGIN
    is_close = partial(
        _meets_cosine_threshold, width=family.width, threshold=core_threshold
    )
    hashed_df = vectors.mapInArrow(
        partial(_hash_vectors, family=family), HASHED_ROWS_SCHEMA
    )
    verifier = CandidateVerifier(family.tables, probes, is_similar, is_close)
    clusters = cluster_duplicates(hashed_df, vectors.drop("id"), verifier, block_rows)
    is_canonical = F.coalesce(
        F.col("id") == F.col("class_id"), F.col("row_key") == F.col("first_key")
    )
    return clusters.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        is_canonical.alias("kept"),
    )


def _to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, with invalid vectors as zero rows.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    and underflow when squaring.
    """
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash_vectors(
    batches: Batches, family: CrossPolytopeLSH
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(1, _COMPONENTS_PER_STEP // family.width)
    for chunk in (
        batch.slice(offset, chunk_size)
        for batch in batches
        for offset in range(0, len(batch), chunk_size)
    ):
        matrix = _to_scaled_matrix(chunk["payload"], family.width)
        digests = [
            hashlib.blake2b(vector, digest_size=16).digest() if is_valid else None
            for vector, is_valid in zip(matrix, matrix.any(axis=1))
        ]
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "row_key": chunk["row_key"],
                "digest": pa.array(digests, pa.binary()),
                "size": np.full(len(chunk), matrix[0].nbytes),
                "buckets": matrix_to_list_array(family.buckets(matrix)),
            }
        )


def _meets_cosine_threshold(
    vectors: pa.Array, left: np.ndarray, right: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, width)
    squared_norms = np.sum(matrix**2, axis=1)
    cosines = (
        matrix[left]
        @ matrix[right].T
        / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
    )
    return cosines >= threshold
