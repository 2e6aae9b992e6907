"""Tests that Order MinHash matches a reference and is sensitive to edits, order and repetition."""

import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sunledger.llm.order_minhash import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    fingerprint,
    fingerprint_similarity,
)
from sunledger.sources.arrow import create_small_dataframe
from tests.llm.support import documents, sort_rows, random_text, words
from tests.support import collect_tuples


def chained_hash(parts):
    """Reproduce Spark's multi-column `xxhash64` for values given as bytes."""
    hash_value = 42
    for part in parts:
        hash_value = xxh64_intdigest(part, hash_value)
    return hash_value


def high_bits(parts):
    return struct.unpack("<q", struct.pack("<Q", chained_hash(parts)))[0] >> 30


def reference_fingerprint(symbols, k, tuple_size, n_tuples):
    occurrences, indexed_hashes = Counter(), []
    for i in range(max(len(symbols) - k, 0) + 1):
        kmer = high_bits(symbol.encode() for symbol in symbols[i : i + k])
        indexed_hashes.append(
            (
                i,
                high_bits(
                    [struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer])]
                ),
            )
        )
        occurrences[kmer] += 1
    tuple_hashes = []
    for tuple_index in range(n_tuples):
        origin = -(1 << 33) + (tuple_index << 34) // n_tuples
        min_hashes = (
            sorted(indexed_hashes, key=lambda item: (item[1] - origin) % (1 << 34))
            * tuple_size
        )[:tuple_size]
        tuple_hashes.append(
            chained_hash(
                struct.pack("<q", hash_value) for _, hash_value in sorted(min_hashes)
            )
        )
    return "-".join(f"{hash_value >> 32:08x}" for hash_value in tuple_hashes)


def compute_similarities(spark, original, variants, **options):
    rows = [
        (n, " ".join(original), " ".join(variant)) for n, variant in enumerate(variants)
    ]
    pairs_df = create_small_dataframe(spark, rows, "n int, a string, b string")
    similarity = fingerprint_similarity(
        *(fingerprint(F.col(column), n_tuples=512, **options) for column in "ab")
    )
    return [
        value
        for _, value in collect_tuples(
            pairs_df.withColumn("alike", similarity), "n", "alike"
        )
    ]


@pytest.mark.parametrize(
    "symbol, split, k, size",
    [(WORD_PATTERN, str.split, 2, 2), (CHARACTER_PATTERN, list, 4, 3)],
)
def test_fingerprints_match_reference(spark, symbol, split, k, size):
    texts = [
        None,
        "",
        " ",
        "one",
        "😀 two",
        "no " * 300,
        random_text(20_000, 1),
        random_text(40, 2),
    ]
    rows = [*enumerate(texts), (7, texts[-1]), (None, random_text(9, 3))]
    signatures_df = documents(spark, rows).select(
        "doc_id", fingerprint(F.col("text"), k, size, 16, symbol).alias("signature")
    )
    assert collect_tuples(signatures_df, "doc_id", "signature") == sort_rows(
        (doc_id, reference_fingerprint(split(text or ""), k, size, 16))
        for doc_id, text in rows
    )


def test_similarity_decreases_with_edit_rate(spark):
    original, rng = words(3000, 1), random.Random(2)
    variants = [
        [
            f"new{i}" if rng.random() < edit_rate else word
            for i, word in enumerate(original)
        ]
        for edit_rate in (0, 0.03, 0.15, 0.4, 1)
    ]
    similarities = compute_similarities(spark, original, variants)
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_order_and_repetition_affect_similarity_of_equal_word_sets(spark):
    original = [f"w{n}" for n in range(2000)]
    shuffled = random.Random(3).sample(original, len(original))
    similarities = compute_similarities(
        spark, original, [original[::-1], shuffled, original * 2], k=1
    )
    assert similarities == pytest.approx([0, 0.5, 0.25], abs=0.08)


def test_single_edit_in_unspaced_cjk_text_keeps_similarity_high(spark):
    text = "".join(
        chr(0x4E00 + n) for n in random.Random(0).choices(range(3000), k=2000)
    )
    variants = [[f"{text[:900]}字{text[901:]}"], [f"字{text}"]]
    assert min(compute_similarities(spark, [text], variants)) > 0.9
