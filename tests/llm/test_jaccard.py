"""Tests that the MinHash join finds the same links and connected components as brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sunledger.llm import buckets, jaccard, jobs
from sunledger.llm.batches import lengths_to_offsets
from sunledger.llm.jaccard import MinHashBanding, drop_near_duplicates, jaccard_join
from tests.llm.support import (
    brute_force_components,
    documents,
    random_text,
    read_stored_rows,
    words,
)
from tests.support import collect_tuples


def expected_components(rows):
    tokenized = [(text or "").lower().split() for _, text in rows]
    ngram_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}
        for w in tokenized
    ]

    def is_linked(a, b):
        overlap = len(ngram_sets[a] & ngram_sets[b])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(ngram_sets[a]) + len(ngram_sets[b]) - overlap
        )

    return brute_force_components([doc_id for doc_id, _ in rows], is_linked)


def edge_case_rows():
    base = words(150, 1)
    chain = words(400, 2)
    boundary = words(55, 3)
    long_text = random_text(200_000, 4)
    texts = [
        *(" ".join([*base[:i], f"edit{i}", *base[i + 1 + i % 9 :]]) for i in range(40)),
        *[" ".join(base)] * 30,
        *(" ".join(chain[i : i + 104]) for i in range(0, 290, 10)),
        *(" ".join(boundary[:count]) for count in (44, 54, 55)),
        *(random_text(60, seed) for seed in range(10, 20)),
        *[
            None,
            None,
            "",
            " \n",
            "two words",
            "Two\tWORDS ",
            "two",
            long_text,
            f"{long_text} more",
        ],
    ]
    duplicate_id_rows = [(500, random_text(30, 5))] * 2 + [(500, random_text(30, 6))]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, random_text(30, 6)),
        (None, random_text(30, 7)),
    ]


@pytest.mark.parametrize("block_rows", [512, 7])
def test_links_and_components_match_brute_force(spark, block_rows):
    rows = edge_case_rows()
    result_df = jaccard_join(documents(spark, rows), block_rows=block_rows)
    assert collect_tuples(
        result_df, "doc_id", "n_links", "class_id"
    ) == expected_components(rows)


def test_deduplication_keeps_lowest_id_per_component(spark):
    rows = [
        (doc_id, text)
        for doc_id, text in edge_case_rows()[:-5]
        if len(text or "") < 10_000
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows), block_rows=3)
    expected = [
        (doc_id,)
        for doc_id, _, component_id in expected_components(rows)
        if doc_id == component_id
    ]
    assert collect_tuples(deduped_df, "doc_id") == expected


@pytest.fixture
def moved(monkeypatch):
    """Record the number of text rows returned by each call to `buckets._tiles`."""
    original_tiles, row_counts = buckets._tiles, []

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(buckets, "_tiles", tiles_spy)
    return row_counts


def replace_words(original, seed, n_edits):
    positions = random.Random(seed).sample(range(len(original)), n_edits)
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(original)
    )


def compute_lsh_buckets(texts):
    ngram_hashes, counts = jaccard._hash_ngrams(pa.array(texts), 5)
    return MinHashBanding.for_recall(0.8, 0.999).buckets(
        ngram_hashes, lengths_to_offsets(counts)[:-1]
    )


def test_loose_cluster_has_bounded_row_replication(spark, moved):
    # Five edits change at most 25 of 596 n-grams, so pairwise Jaccard similarity is about 0.85.
    original, n_docs = words(600, 1), 8000
    texts = [replace_words(original, n, 5) for n in range(n_docs)]
    result_rows = jaccard_join(documents(spark, enumerate(texts))).collect()
    bands = compute_lsh_buckets(texts)
    assert [row.class_id for row in result_rows] == [0] * n_docs
    # All pairs exceed the threshold, so a link may be missed only if no LSH band collides.
    missed_links = {
        row.doc_id: n_docs - 1 - row.n_links
        for row in result_rows
        if row.n_links != n_docs - 1
    }
    for doc_id, count in missed_links.items():
        assert (
            0
            < count
            <= np.all(bands[list(missed_links)] != bands[doc_id], axis=1).sum()
        )
    # All-pairs tiling would replicate each text 16 times in each of its groups.
    assert sum(moved) < 8 * n_docs


def test_cluster_near_threshold_matches_brute_force(spark):
    original = words(300, 1)
    rows = [(n, replace_words(original, n % 350, n % 7)) for n in range(400)]
    result_df = jaccard_join(documents(spark, rows), block_rows=32)
    assert collect_tuples(
        result_df, "doc_id", "n_links", "class_id"
    ) == expected_components(rows)


def test_tight_cluster_avoids_all_pairs_comparison(spark, moved):
    base = words(300, 1)
    texts = [" ".join([*base, f"end{n % 1500}"]) for n in range(2000)]
    rows = list(enumerate([*texts, " ".join(base[:255]), " ".join(base[:215])]))
    result_df = jaccard_join(documents(spark, rows), block_rows=10)
    expected_cluster = [(n, 2000, 0) for n in range(2000)]
    assert collect_tuples(result_df, "doc_id", "n_links", "class_id") == [
        *expected_cluster,
        (2000, 2001, 0),
        (2001, 1, 0),
    ]
    # All-pairs tiling would replicate each distinct text 150 times.
    assert sum(moved) < 10 * 1500


def test_job_matches_brute_force(spark, fleet):
    actual = collect_tuples(
        jobs.ngram_jaccard_join(spark, fleet), "doc_id", "n_links", "class_id"
    )
    assert actual == expected_components(
        read_stored_rows(fleet, "documents", "doc_id", "text")
    )


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text = random_text(100, 1)
    other_text = random_text(100, 2)
    rows = [
        (3, text),
        (2, f"{text} end"),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (2, f"{text} end"),
        (7, other_text),
        (8, None),
        (9, ""),
    ]


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.999), (0.5, 0.9), (0.95, 0.9999), (1, 0.99)]
)
def test_banding_uses_minimum_bands_for_target_recall(threshold, recall):
    banding = MinHashBanding.for_recall(threshold, recall)
    assert banding.bands * banding.rows <= 256
    assert banding.recall(threshold) >= recall
    assert MinHashBanding(banding.bands - 1, banding.rows).recall(threshold) < recall
