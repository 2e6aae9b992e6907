"""Tests for polarisation-identity covariance against direct multiplication, and whitening against NumPy."""

import math
from fractions import Fraction

import numpy as np
import pytest

from sunledger.llm import jobs
from sunledger.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    compute_covariance,
    whiten,
)
from sunledger.sources.arrow import create_small_dataframe
from tests.llm.support import read_stored_rows, create_corpus_df, write_corpus
from tests.support import assert_same_rows, collect_dicts, collect_tuples

INVALID_VECTORS = [
    None,
    [None] * 6,
    [math.nan] * 6,
    [1.0] * 5 + [math.inf],
    [-math.inf] * 6,
]


def make_correlated_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(count, 6)) @ rng.normal(size=(6, 6)) + 40).tolist()


def assert_whitened(result_df, rows):
    valid_rows = [
        row
        for row in rows
        if row[1] and None not in row[1] and np.isfinite(row[1]).all()
    ]
    quantized = np.floor(
        256 * np.array([vector for _, vector in sorted(valid_rows)])
    ).astype(np.int64)
    distinct_vectors = np.unique(quantized, axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    expected = (
        (quantized - distinct_vectors.mean(axis=0)) @ axes / np.sqrt(variances)
    )[:, :-5:-1]
    deviations = (
        (len(distinct_vectors) * quantized - distinct_vectors.sum(axis=0)) ** 2
    ).sum(axis=1)

    result_rows = collect_dicts(result_df, "vec_id", "component")
    actual = {
        name: np.reshape([row[name] for row in result_rows], (-1, 4))
        for name in result_df.columns
    }
    assert actual["vec_id"][:, 0].tolist() == sorted(vec_id for vec_id, _ in valid_rows)
    assert (actual["component"] == [1, 2, 3, 4]).all()
    assert (actual["n"] == len(distinct_vectors)).all()
    assert (actual["deviation"] == deviations[:, None]).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.allclose(actual["whitened"] * signs, expected, rtol=0, atol=1e-8)
    assert np.allclose(
        actual["explained"], variances[:-5:-1] / variances.sum(), rtol=1e-10
    )
    assert 0 <= actual["identity_error"].min() == actual["identity_error"].max() < 1e-10


def test_job_matches_numpy(spark, fleet):
    rows = read_stored_rows(fleet, "embeddings", "vec_id", "embedding")
    assert_whitened(jobs.embedding_whitening(spark, fleet), rows)


def test_counts_duplicates_once_and_drops_invalid_vectors(spark, tmp_path):
    vectors = make_correlated_vectors(200)
    rows = list(
        enumerate(
            [*vectors, *[vectors[0]] * 100, [0.0] * 6, [-0.0] * 6, *INVALID_VECTORS]
        )
    )
    assert_whitened(
        jobs.embedding_whitening(spark, write_corpus(tmp_path, embeddings=rows)), rows
    )


@pytest.mark.parametrize("reach, offset", [(9, 0), (9, 1 << 61), (1 << 62, 0)])
def test_covariance_is_exact_for_small_and_large_integers(spark, reach, offset):
    vectors = (
        np.random.default_rng(1).integers(-reach, reach, (50, 4)) + offset
    ).astype(object)
    n, sums = len(vectors), vectors.sum(axis=0)
    centred = n * vectors - sums
    expected = [
        [float(Fraction(total, n**3)) for total in row] for row in centred.T @ centred
    ]
    vectors_df = create_small_dataframe(
        spark, zip(vectors.tolist()), "x array<long>"
    ).repartition(7)
    assert compute_covariance(vectors_df, n, sums).tolist() == expected


def test_model_is_independent_of_partitioning(spark):
    embeddings_df = create_corpus_df(
        spark, "embeddings", list(enumerate(make_correlated_vectors(3000)))
    )
    single_partition_model, multi_partition_model = (
        fit_whitening(embeddings_df.repartition(count)) for count in (1, 11)
    )
    assert np.array_equal(single_partition_model.axes, multi_partition_model.axes)
    whitened = np.array(
        collect_tuples(whiten(embeddings_df, multi_partition_model), "whitened")
    )[:, 0]
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(6), atol=1e-9)


def test_saved_model_reproduces_whitening_on_later_batch(spark, tmp_path):
    rows = list(enumerate(make_correlated_vectors(50)))
    training_dir = write_corpus(tmp_path / "first", embeddings=rows)
    inference_dir = write_corpus(tmp_path / "later", embeddings=rows[:3])
    expected_df = jobs.embedding_whitening(
        spark, training_dir, output=f"{tmp_path}/out"
    ).filter("vec_id < 3")
    actual_df = jobs.embedding_whitening(
        spark, inference_dir, fitted=f"{tmp_path}/out/whitening.json"
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_deviations_stay_exact_for_ten_billion_vectors(spark, tmp_path):
    n, sums = 10**10, np.array([7, -(10**12)], object)
    WhiteningModel(256, n, sums, np.eye(2), np.ones(2), 2.0).write(
        spark, f"{tmp_path}/model.json"
    )
    data_dir = write_corpus(tmp_path, embeddings=[(1, [1.0, 0.5])])
    result_df = jobs.embedding_whitening(
        spark, data_dir, 1, fitted=f"{tmp_path}/model.json"
    )
    expected = (256 * n - sums[0]) ** 2 + (128 * n - sums[1]) ** 2
    assert collect_tuples(result_df, "deviation", "wide_deviation") == [
        (None, expected)
    ]


def test_handles_mismatched_dimensions_extreme_values_and_null_ids(spark):
    rows = [
        *enumerate(make_correlated_vectors(9)),
        (20, []),
        (21, [1.0] * 100_000),
        *[(None, [3e300] * 6)] * 2,
    ]
    embeddings_df = create_corpus_df(spark, "embeddings", rows)
    model = fit_whitening(embeddings_df)
    assert (model.n, len(model.sums)) == (10, 6)
    result_df = whiten(embeddings_df, model)
    assert collect_tuples(result_df.filter("whitened IS NULL"), "vec_id") == [
        (20,),
        (21,),
    ]
    assert (
        collect_tuples(result_df.filter("vec_id IS NULL"), "deviation") == [(None,)] * 2
    )
    assert result_df.count() == len(rows)


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([[1.0, 2.0]] * 2, [(1, None, 0.0)] * 2 + [(2, None, 0.0)] * 2),
        (
            [[0.0, 0.0], [3.0, 0.0]],
            [(1, -1.0, 1.0), (1, 1.0, 1.0)] + [(2, None, 0.0)] * 2,
        ),
        ([[]], [(component, None, 0.0) for component in (1, 2, 3, 4)]),
        (INVALID_VECTORS, []),
    ],
)
def test_zero_variance_components_are_not_whitened(spark, tmp_path, vectors, expected):
    result_df = jobs.embedding_whitening(
        spark, write_corpus(tmp_path, embeddings=enumerate(vectors))
    )
    assert collect_tuples(result_df, "component", "whitened", "explained") == expected
