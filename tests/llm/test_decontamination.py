"""Tests that FM-index decontamination matches a brute-force sliding-window search."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm import jobs
from sunledger.llm.decontamination import (
    build_index,
    find_contamination,
    remove_contamination,
)
from sunledger.llm.fm_index import END_SYMBOL, FMIndex, build_suffix_array
from sunledger.sources.workspace import materialize
from tests.llm.support import (
    documents,
    sort_rows,
    random_text,
    read_stored_rows,
    create_corpus_df,
    words,
    write_corpus,
)
from tests.support import collect_tuples

TEXTS = st.lists(st.lists(st.integers(1, 4), max_size=70), min_size=1, max_size=6)
PHRASES = st.lists(
    st.lists(st.integers(1, 4), min_size=1, max_size=5), min_size=1, max_size=8
)


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(rows, items, window=10):
    """Yield each document's id, word count, contaminated spans and matching benchmark item ids."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = split_words(text)
        for i in range(max(len(tokens) - window + 1, min(len(tokens), 1))):
            items_by_ngram[tokens[i : i + window]].add(item_id)
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        tokens = split_words(text)
        hit_mask, matched_ids = bytearray(len(tokens)), set()
        for length in lengths:
            for i in range(len(tokens) - length + 1):
                if tokens[i : i + length] in items_by_ngram:
                    hit_mask[i : i + length] = b"x" * length
                    matched_ids |= items_by_ngram[tokens[i : i + length]]
        spans = [match.span() for match in re.finditer(b"x+", hit_mask)]
        yield doc_id, len(tokens), spans, sorted(
            str(item) for item in matched_ids - {None}
        )


def search(spark, rows, items, shard_bytes=1 << 20, **options):
    index_df = materialize(build_index(documents(spark, rows), shard_bytes))
    return find_contamination(
        index_df, create_corpus_df(spark, "benchmark", items), **options
    )


def concat_with_terminators(texts):
    return np.array(
        [symbol for text in texts for symbol in (*text, END_SYMBOL)], np.int32
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_suffix_array_sorts_suffixes_up_to_terminator(texts):
    symbols = concat_with_terminators(texts * 2).tolist()

    def suffix_key(start):
        end = symbols.index(END_SYMBOL, start)
        return symbols[start : end + 1], end

    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=suffix_key
    )


@given(TEXTS, PHRASES, st.integers(1, 9))
@settings(deadline=None, database=None)
def test_backward_search_and_locate_find_all_occurrences(texts, phrases, sample_step):
    symbols = concat_with_terminators(texts)
    index = FMIndex.of(symbols, sample_step)
    lengths = np.array([len(p) for p in phrases])
    query_symbols = np.array(
        [s if s <= symbols.max() else -1 for phrase in phrases for s in phrase]
    )
    starts, counts = index.search(query_symbols, np.cumsum(lengths) - lengths, lengths)
    for phrase, start, count in zip(phrases, starts, counts):
        positions = range(len(symbols))
        expected = [
            i for i in positions if symbols[i : i + len(phrase)].tolist() == phrase
        ]
        assert sorted(index.locate(np.arange(start, start + count))) == expected


@pytest.mark.parametrize("shard_bytes, block_bytes", [(1 << 20, 1 << 20), (300, 400)])
def test_edge_cases_match_brute_force(spark, shard_bytes, block_bytes):
    item_words = words(30, 1)
    other_words = words(12, 2)
    full_text = " ".join(item_words)
    prefix = " ".join(item_words[:9])
    items = [
        (2, full_text),
        (2, full_text),
        (10, f"{prefix} {item_words[9]} and more"),
        (2, " ".join(other_words)),
        (3, "Rare ÉTÉ"),
        (4, None),
        (5, " ?! "),
        (None, "nameless item"),
        (6, "la " * 12),
    ]
    texts = [
        None,
        "",
        "...",
        full_text,
        full_text.title().replace(" ", ",\n"),
        prefix,
        " ".join(item_words[9:18]),
        " ".join([*item_words[:10], *other_words[:10], "gap", *item_words[15:]]),
        "rare ÉTÉ",
        "rare été",
        "rare",
        "a_Nameless\x00ITEM!",
        "la " * 500,
        "la " * 9,
        f"{random_text(150_000, 3)} {full_text}",
    ]
    rows = [*enumerate(texts), *[(50, full_text)] * 40, (50, prefix), (None, full_text)]
    result_rows = search(
        spark, rows, items, shard_bytes, block_bytes=block_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_words, list(map(tuple, r.spans)), r["items"])
        for r in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_contamination(rows, items))


@pytest.mark.parametrize("items", [[], [(1, None), (2, "")], [(1, "absent")]])
def test_empty_or_unmatched_benchmark_reports_no_contamination(spark, items):
    result_df = search(spark, [(1, "two words"), (2, None), (3, "")], items)
    assert collect_tuples(result_df, "n_words", "n_hit", "items") == [
        (0, 0, []),
        (0, 0, []),
        (2, 0, []),
    ]


def test_removes_only_contaminated_spans(spark):
    rows = [(1, "Größe: Two, plus TWO; ok two plus two"), (2, "two plus"), (3, None)]
    rows += [(4, "two plus two")] * 2
    docs_df = documents(spark, rows)
    cleaned_df = remove_contamination(
        docs_df, search(spark, rows, [(1, "two plus two")])
    )
    assert cleaned_df.columns == docs_df.columns
    assert collect_tuples(cleaned_df, "doc_id", "text") == [
        (1, "Größe: ; ok "),
        (2, "two plus"),
        (3, None),
        (4, ""),
        (4, ""),
    ]


def test_job_matches_brute_force(spark, fleet):
    rows = read_stored_rows(fleet, "documents", "doc_id", "text")
    items = read_stored_rows(fleet, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            sum(end - start for start, end in spans),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(spans),
            spans,
        )
        for doc_id, n_words, spans, item_ids in brute_force_contamination(rows, items)
    ]
    assert sorted(jobs.benchmark_decontamination(spark, fleet).collect()) == sorted(
        expected
    )
    assert any(spans for *_, spans in expected)


def test_stored_index_is_reusable_with_new_benchmark(spark, tmp_path):
    rows = [(1, random_text(40, 1)), (2, random_text(40, 2))]
    first_dir = write_corpus(tmp_path / "first", documents=rows, benchmark=rows[:1])
    second_dir = write_corpus(tmp_path / "later", benchmark=rows[1:])
    jobs.benchmark_decontamination(spark, first_dir, f"{tmp_path}/out", clean=True)
    assert read_stored_rows(f"{tmp_path}/out", "documents", "doc_id", "text") == [
        (1, ""),
        rows[1],
    ]
    result_df = jobs.benchmark_decontamination(
        spark, second_dir, index=f"{tmp_path}/out/index.parquet"
    )
    assert collect_tuples(result_df, "doc_id", "n_hit") == [(1, 0), (2, 40)]


def test_leak_report_counts_matching_documents_for_every_item(spark, tmp_path):
    common = random_text(12, 1)
    rare = random_text(12, 2)
    items = [
        (1, common),
        (1, common),
        (2, rare),
        (3, random_text(12, 3)),
        (4, None),
        (None, rare),
    ]
    rows = [
        (9, f"{common} {rare} {rare}"),
        (7, common),
        (7, common),
        (None, common),
        (1, None),
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=items)
    leaks_df = jobs.leaked_benchmark_items(spark, data_dir)
    assert collect_tuples(leaks_df, *leaks_df.columns) == [
        ("1", 4, 7),
        ("2", 1, 9),
        ("3", 0, None),
        ("4", 0, None),
    ]
