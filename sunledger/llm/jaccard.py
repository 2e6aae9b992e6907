"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding (Broder, 1997)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm import batches as arrays
from sunledger.llm.buckets import (
    BLOCK_ROWS,
    CORE_MARGIN,
    HASHED_ROWS_SCHEMA,
    CandidateVerifier,
    cluster_duplicates,
)
from sunledger.llm.corpus import row_key, select_texts

# Number of n-gram columns per step of a tile's blocked matrix multiplication.
_MATMUL_BLOCK_WIDTH = 4096
# Use enough anchors per cluster that a majority vote filters out any single text's edits.
_NUM_ANCHORS = 24


@dataclass(frozen=True)
class MinHashBanding:
    """LSH banding of `bands` * `rows` MinHashes. Candidate pairs match on at least one full band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 256
    ) -> MinHashBanding:
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                min_bands = math.log1p(-recall) / math.log1p(
                    -min(threshold**rows, recall)
                )
                return cls(math.ceil(min_bands), rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, ngrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the band hashes of the non-empty sets that begin at offsets `starts` in `ngrams`."""
        seeds = arrays.mix64(np.arange(self.bands * self.rows)).astype(
            np.uint32
        ) | np.uint32(1)
        high_bits = (ngrams >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(high_bits)
        minhashes = [
            np.minimum.reduceat(np.multiply(high_bits, seed, out=permuted), starts)
            for seed in seeds
        ]
        band_hashes = arrays.mix64(np.arange(self.bands))[:, None]
        for row in np.reshape(minhashes, (self.rows, self.bands, len(starts))):
            band_hashes = arrays.mix64(band_hashes ^ row)
        return band_hashes.T.astype(np.int64)


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster documents whose word `n`-gram sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `class_id` (the minimum ID in its connected component),
    `n_links` (the number of other rows it matches directly) and `kept` (whether it is the first row
    in its cluster). Every match is verified on the full sets, either directly or via a third set
    very close to both. A pair exactly at the threshold is found with probability `recall`, and more
    similar pairs with near certainty.

    Texts are lowercased and split on whitespace. A text with fewer than `n` words is a single
    n-gram; null, empty and blank texts match nothing. Long texts are not truncated. Duplicate rows
    match each other and get identical results. Rows with null or duplicate IDs are processed
    normally; `class_id` is null only if every ID in the cluster is. Empty input returns no rows.
    """
    core_threshold = (1 + threshold) / 2 + CORE_MARGIN
    clusters_df = _cluster_documents(
        docs, n, threshold, core_threshold, recall, block_rows, _NUM_ANCHORS
    )
    is_first = F.col("row_key") == F.col("first_key")
    return clusters_df.select(
        F.col("id").alias("doc_id"), "class_id", "n_links", is_first.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the first row of each `jaccard_join` cluster unchanged, keeping duplicate rows once."""
    # Link counts are not needed, so texts that match the same leader can skip pairwise comparison.
    clusters_df = _cluster_documents(docs, n, threshold, threshold, recall, block_rows)
    representatives_df = clusters_df.filter("row_key = first_key")
    rows_df = select_texts(
        docs.select("doc_id", "text", F.struct("*").alias("row")), ["row"]
    )
    deduplicated_df = rows_df.groupBy(row_key()).agg(F.first("row").alias("row"))
    return deduplicated_df.join(representatives_df, "row_key", "left_semi").select(
        "row.*"
    )


def _cluster_documents(
    docs: DataFrame,
    n: int,
    threshold: float,
    core_threshold: float,
    recall: float,
    block_rows: int,
    n_extra_anchors: int = 0,
) -> DataFrame:
    banding = MinHashBanding.for_recall(threshold, recall)
    keyed_df = select_texts(docs).select("doc_id", row_key(), "text")
    signatures_df = keyed_df.mapInArrow(
        partial(_compute_signatures, n=n, banding=banding), HASHED_ROWS_SCHEMA
    )
    payloads_df = keyed_df.select("row_key", F.col("text").alias("payload"))
    is_similar = partial(_meets_jaccard_threshold, n=n, threshold=threshold)
    is_near_consensus = partial(_is_near_consensus, n=n, threshold=core_threshold)
    verifier = CandidateVerifier(
        banding.bands, 1, is_similar, is_near_consensus, n_extra_anchors
    )
    return cluster_duplicates(signatures_df, payloads_df, verifier, block_rows)


def _hash_ngrams(strings: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all n-grams in text order, and the n-gram count per string."""
    words, n_words = arrays.split_words(pc.utf8_lower(strings))
    # Pad each text with n - 1 zeros so that a short text still forms one complete n-gram.
    starts = arrays.lengths_to_offsets(n_words + n - 1)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], n_words)] = arrays.hash_strings(words)
    ngrams = np.zeros(starts[-1], np.uint64)
    for offset in range(n):
        ngrams = arrays.mix64(ngrams ^ padded[offset : offset + len(ngrams)])
    counts = np.maximum(n_words - n + 1, np.minimum(n_words, 1))
    return ngrams[arrays.concat_ranges(starts[:-1], counts)], counts


def _compute_signatures(
    batches: arrays.Batches, n: int, banding: MinHashBanding
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches, "text"):
        ngrams, counts = _hash_ngrams(chunk["text"], n)
        offsets = arrays.lengths_to_offsets(counts)
        buckets = np.zeros((len(chunk), banding.bands), np.int64)
        buckets[counts > 0] = banding.buckets(ngrams, offsets[:-1][counts > 0])
        digests = [
            (
                hashlib.blake2b(ngrams[start:end], digest_size=16).digest()
                if end > start
                else None
            )
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "id": chunk["doc_id"],
                "row_key": chunk["row_key"],
                "digest": pa.array(digests, pa.binary()),
                "size": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "buckets": arrays.matrix_to_list_array(buckets),
            }
        )


def _meets_jaccard_threshold(
    strings: pa.Array, left: np.ndarray, right: np.ndarray, n: int, threshold: float
) -> np.ndarray:
    """Check the exact Jaccard similarity of all pairs by multiplying n-gram incidence matrices."""
    sides = [_build_ngram_sets(strings.take(rows), n) for rows in (left, right)]
    shared_ngrams = np.intersect1d(
        *(ngrams[arrays.run_start_mask(ngrams)] for ngrams, _, _ in sides), True
    )
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_ngrams), _MATMUL_BLOCK_WIDTH):
        left_matrix, right_matrix = (
            _build_incidence_matrix(
                *side, shared_ngrams[start : start + _MATMUL_BLOCK_WIDTH]
            )
            for side in sides
        )
        intersection_sizes += left_matrix @ right_matrix.T
    (_, _, left_sizes), (_, _, right_sizes) = sides
    return (
        intersection_sizes / (left_sizes[:, None] + right_sizes - intersection_sizes)
        >= threshold
    )


def _is_near_consensus(
    strings: pa.Array, rows: np.ndarray, anchors: np.ndarray, n: int, threshold: float
) -> np.ndarray:
    """Check each row's exact Jaccard similarity to the n-grams found in a majority of the anchors.

    For edited copies, this consensus set recovers the original, which is half as far from each
    copy as the copies are from each other.
    """
    anchor_ngrams, anchor_counts = np.unique(
        _build_ngram_sets(strings.take(anchors), n)[0], return_counts=True
    )
    consensus = anchor_ngrams[2 * anchor_counts > len(anchors)]
    ngrams, row_indices, sizes = _build_ngram_sets(strings.take(rows), n)
    intersection_sizes = np.bincount(
        row_indices[np.isin(ngrams, consensus)], minlength=len(rows)
    )
    return (
        intersection_sizes / (sizes + len(consensus) - intersection_sizes) >= threshold
    )[:, None]


def _build_ngram_sets(
    strings: pa.Array, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (n-gram, row) pairs sorted by n-gram, and the size of each row's set."""
    chunks = arrays.split_batches([pa.record_batch({"text": strings})], "text")
    ngrams, counts = map(
        np.concatenate, zip(*(_hash_ngrams(chunk["text"], n) for chunk in chunks))
    )
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    rows = np.repeat(np.arange(len(strings)), counts)[order]
    is_first = arrays.run_start_mask(ngrams, rows)
    return (
        ngrams[is_first],
        rows[is_first],
        np.bincount(rows[is_first], minlength=len(strings)),
    )


def _build_incidence_matrix(
    ngrams: np.ndarray, rows: np.ndarray, sizes: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    block_slice = slice(
        ngrams.searchsorted(columns[0]), ngrams.searchsorted(columns[-1], "right")
    )
    column_indices = columns.searchsorted(ngrams[block_slice])
    is_present = columns[column_indices] == ngrams[block_slice]
    matrix = np.zeros((len(sizes), len(columns)), np.float32)
    matrix[rows[block_slice][is_present], column_indices[is_present]] = 1
    return matrix
