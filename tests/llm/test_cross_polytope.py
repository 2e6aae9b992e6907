"""Tests that cross-polytope LSH finds the same links as brute-force pairwise comparison."""

import numpy as np
import pytest

from sunledger.llm.cross_polytope import (
    CrossPolytopeLSH,
    find_near_duplicate_vectors,
    random_rotation,
)
from tests.llm.support import brute_force_components, create_corpus_df
from tests.support import collect_tuples


def random_vectors_at_cosine(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= unit * np.sum(unit * orthogonal, axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal


def test_rotation_preserves_inner_products():
    vectors = np.random.default_rng(1).normal(size=(20, 64))
    rotated = random_rotation(vectors, np.random.default_rng(2))
    assert np.allclose(rotated @ rotated.T, vectors @ vectors.T, atol=1e-3)
    assert not np.allclose(rotated, vectors)


@pytest.mark.parametrize("block_rows", [512, 9])
def test_links_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 48))
    cluster = random_vectors_at_cosine(np.tile(base[0], (50, 1)), 0.985, rng)
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(chain[-1], 0.92, rng))
    parts = [
        base,
        cluster,
        *chain[1:],
        random_vectors_at_cosine(base[2:30], 0.899, rng),
        np.tile(base[0], (40, 1)),
    ]
    vectors = np.vstack([*parts, 7 * random_vectors_at_cosine(base[30:], 0.93, rng)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit @ unit.T >= 0.9
    ids = rng.permutation(len(vectors)).tolist()

    embeddings_df = create_corpus_df(spark, "embeddings", zip(ids, vectors.tolist()))
    result_df = find_near_duplicate_vectors(embeddings_df, block_rows=block_rows)
    assert collect_tuples(result_df, *result_df.columns) == [
        (*row, row[0] == row[2])
        for row in brute_force_components(ids, lambda a, b: adjacency[a, b])
    ]


def test_finds_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(1000, 64))
    vectors = np.vstack([base, random_vectors_at_cosine(base, 0.9001, rng)])
    result_df = find_near_duplicate_vectors(
        create_corpus_df(spark, "embeddings", enumerate(vectors.tolist()))
    )
    assert (
        result_df.filter("n_links = 1 AND component_id = vec_id % 1000").count()
        >= 0.99 * 2000
    )


@pytest.mark.parametrize("n_vectors", [10**3, 10**10])
def test_recall_holds_as_table_grows(n_vectors):
    lsh = CrossPolytopeLSH.for_recall(n_vectors, 64, 0.9, 0.99, probes=8)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(500, 64))
    left_buckets, right_buckets = (
        lsh.buckets(vectors).reshape(500, lsh.tables, 8)
        for vectors in (base, random_vectors_at_cosine(base, 0.9, rng))
    )
    collisions = (left_buckets == right_buckets[..., :1]) | (
        right_buckets == left_buckets[..., :1]
    )
    assert collisions.any(axis=(1, 2)).mean() >= 0.97


def test_links_edge_case_vectors_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    edge_cases = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300]),
        (None, [1e-300, 0.0, 0.0]),
    ]
    rows = [*enumerate(invalid_vectors), *edge_cases, (22, [-1.0, 0.0])]
    result_df = find_near_duplicate_vectors(create_corpus_df(spark, "embeddings", rows))
    assert collect_tuples(result_df, *result_df.columns) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 0, 22, True),
    ]


def test_high_dimensional_invalid_vectors_do_not_affect_valid_vectors(spark):
    vectors = [[1.0, 2.0], [1.0, 2.1], [0.0] * 100_000, [float("nan")] * 100_000]
    result_df = find_near_duplicate_vectors(
        create_corpus_df(spark, "embeddings", enumerate(vectors))
    )
    assert collect_tuples(result_df, "vec_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]
