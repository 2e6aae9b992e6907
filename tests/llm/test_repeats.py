"""Tests for prefix-free suffix sorting and substring deduplication against a brute-force reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sunledger.llm import jobs, repeats
from sunledger.llm.prefix_free import PrefixFreeParse, TriggerRule
from sunledger.llm.repeats import remove_repeats
from tests.llm.support import documents, sort_rows, random_text, read_stored_rows
from tests.support import collect_tuples


def brute_force_remove_repeats(rows, length):
    """Yield each document's ID, removed spans and remaining bytes by counting all byte n-grams."""
    texts = [(text or "").encode() for _, text in rows]
    ngrams_by_doc = [
        [hash(t[pos : pos + length]) for pos in range(len(t) - length + 1)]
        for t in texts
    ]
    ngram_counts = Counter(
        ngram for doc_ngrams in ngrams_by_doc for ngram in doc_ngrams
    )
    for (doc_id, _), text, doc_ngrams in zip(rows, texts, ngrams_by_doc):
        removal_mask = bytearray(len(text))
        for pos, ngram in enumerate(doc_ngrams):
            if ngram_counts[ngram] > 1:
                removal_mask[pos : pos + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, length, **options):
    result_rows = remove_repeats(documents(spark, rows), length, **options).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows, length))
    actual_passages = [
        (row.doc_id, list(map(tuple, row.passages))) for row in result_rows
    ]
    expected_passages = brute_force_remove_repeats(
        rows, options.get("passage_length") or length
    )
    assert sort_rows(actual_passages) == sort_rows(row[:2] for row in expected_passages)


def make_repetitive_texts(count, max_segments, seed):
    """Generate texts over a two-letter alphabet with runs, periodic patterns and many short repeats."""
    rng = random.Random(seed)

    def make_segment():
        return "".join(rng.choices("ab", k=rng.randint(1, 9))) * rng.choice(
            [1, 1, 1, 2, 7]
        )

    return [
        "".join(make_segment() for _ in range(rng.randint(0, max_segments)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("length", [4, 5, 21, 64, 400])
def test_every_substring_of_given_length_contains_trigger(length):
    trigger_rule = TriggerRule(length)
    for text in [
        "a" * 900,
        "abc" * 300,
        random_text(300, 1),
        "".join(make_repetitive_texts(9, 40, 2)),
    ]:
        _, positions, _ = trigger_rule.find(pa.array([text]))
        starts = np.arange(len(text.encode()) - length + 1)
        first_trigger_ends = (
            positions[positions.searchsorted(starts)] + trigger_rule.window
        )
        assert (first_trigger_ends <= starts + length).all()


def test_prefix_free_parse_sorts_suffixes():
    contexts = [
        text.encode()[:40]
        for text in make_repetitive_texts(400, 12, 3)
        if len(text) >= 24
    ]
    batches = list(
        PrefixFreeParse(pa.array(contexts), TriggerRule(24)).sorted_suffixes()
    )
    assert len(batches) > 1
    for rows, offsets, differs in batches:
        suffixes = [contexts[row][offset:] for row, offset in zip(rows, offsets)]
        assert suffixes == sorted(suffixes)
        assert list(differs[1:]) == [
            a[:24] != b[:24] for a, b in zip(suffixes, suffixes[1:])
        ]


@pytest.mark.parametrize(
    "length, slice_contexts", [(18, 10_000), (18, 2), (41, 10_000), (41, 3)]
)
def test_repetitive_texts_match_brute_force(spark, length, slice_contexts):
    assert_matches_brute_force(
        spark,
        list(enumerate(make_repetitive_texts(150, 25, length))),
        length,
        slice_contexts=slice_contexts,
    )


@pytest.mark.parametrize("slice_contexts", [10_000, 3])
def test_shorter_repeats_are_reported_but_not_removed(spark, slice_contexts):
    rows = list(enumerate(make_repetitive_texts(150, 25, 7)))
    assert_matches_brute_force(
        spark, rows, 41, passage_length=24, slice_contexts=slice_contexts
    )


@pytest.mark.parametrize(
    "slice_contexts, passage_length", [(10_000, None), (4, None), (4, 250)]
)
def test_edge_case_rows_match_brute_force(spark, slice_contexts, passage_length):
    passage = random_text(120, 1)
    ascii_text = random_text(200, 2).replace("é", "e")
    texts = [
        *(
            f"{random_text(30, seed)} {passage} {random_text(30, seed + 50)}"
            for seed in range(10, 40)
        ),
        *(f"{delimiter}{ascii_text[:400]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{ascii_text[500:899]}{delimiter}" for delimiter in "34"),
        *(
            passage[:250],
            passage[250:500],
            f"{random_text(90, 3)}|{random_text(90, 3)}",
        ),
        *(None, "", "short", "short", "z" * 400, "y" * 401, "no " * 40_000, "\0" * 900),
        f"{random_text(60_000, 4)}{passage}",
    ]
    rows = [
        *enumerate(texts),
        *[(900, random_text(80, 5))] * 2,
        (900, random_text(80, 6)),
        (None, passage),
    ]
    assert_matches_brute_force(
        spark, rows, 400, slice_contexts=slice_contexts, passage_length=passage_length
    )


@pytest.fixture
def sorted_bytes(monkeypatch):
    """Record the number of context bytes that each run submits for sorting."""
    original_look_up, totals = repeats._look_up, []

    def look_up_spy(*args):
        tied, entries_df = original_look_up(*args)
        totals.append(
            sum(entry.length for row in entries_df.collect() for entry in row.entries)
        )
        return tied, entries_df

    monkeypatch.setattr(repeats, "_look_up", look_up_spy)
    return totals


def test_exact_duplicates_do_not_increase_sorted_bytes(spark, sorted_bytes):
    originals = [random_text(600, seed) for seed in range(20)]
    edited = [f"{text[:1500]}#{text[1501:]}" for text in originals]
    for texts in (originals * 2, originals + edited, originals * 30 + edited):
        assert_matches_brute_force(spark, list(enumerate(texts)), 400)
    duplicates_only_bytes, one_copy_bytes, many_copies_bytes = sorted_bytes
    assert duplicates_only_bytes == 0
    assert 0 < one_copy_bytes == many_copies_bytes < len("".join(originals + edited))


def test_splitting_multibyte_character_leaves_valid_text(spark):
    passage = random_text(100, 1)
    result_df = remove_repeats(
        documents(spark, [(1, f"{passage}é!"), (2, f"{passage}è?")]), keep=["id"]
    )
    assert collect_tuples(result_df, "id", "kept", "text") == [
        ("extra", b"\xa8?", "?"),
        ("extra", b"\xa9!", "!"),
    ]


def test_output_columns_replace_passthrough_columns_with_same_name(spark):
    result_df = remove_repeats(
        documents(spark, [(1, "short")]), keep=["spans", "doc_id", "id"]
    )
    assert collect_tuples(result_df, "doc_id", "id", "spans") == [(1, "extra", [])]


def test_job_matches_brute_force_and_shuffles_documents_once(spark, fleet, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = read_stored_rows(fleet, "documents", "doc_id", "text")
    passages = {
        doc_id: spans for doc_id, spans, _ in brute_force_remove_repeats(rows, 250)
    }
    expected = [
        (
            doc_id,
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
            remaining_bytes.decode(errors="ignore"),
            spans,
            sum(end - start for start, end in passages[doc_id]),
            passages[doc_id],
        )
        for doc_id, spans, remaining_bytes in brute_force_remove_repeats(rows, 400)
    ]
    report_df = jobs.suffix_array_dedup(spark, fleet).drop("n_bytes")
    assert sorted(map(tuple, report_df.collect())) == sorted(expected)
    assert "ReusedExchange" in report_df._jdf.queryExecution().executedPlan().toString()
