"""Tests that each stage's output reaches the packed sequences. Spam and emails are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sunledger.llm.corpus import read_tokenizer_file
from tests.llm.support import documents, random_text, write_corpus
from tests.support import collect_tuples

FILTERS = dict(corpus_pipeline.STAGES[:-1])
LONG = random_text(100_000, 1)
TWICE = random_text(100, 2)
EDGE_CASE_ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, LONG),
    (4, TWICE),
    (4, TWICE),
    (5, "a@b.c"),
]


def test_pipeline_handles_injected_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {n: random_text(150, n) for n in range(80)}
    spam = {
        n: random_text(150, n).upper().replace(" ", "!!! $$$ ") for n in range(100, 150)
    }
    passage = random_text(51, 999)
    injected = {
        200: clean[0],
        201: f"{clean[1]} kalo",
        202: f"{random_text(150, 202)}({passage})",
        203: f"[{passage}]{random_text(150, 203)}",
        204: f"{random_text(150, 204)} someone@example.com",
    }
    labels = [(n, int(n in clean), 0) for n in (*range(70), *range(100, 140))]
    data_dir = write_corpus(
        tmp_path, documents=(clean | spam | injected).items(), labels=labels
    )

    chunks = collect_tuples(corpus_pipeline.run(spark, data_dir), "doc_id", "ids")
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(None, "byte_bpe_50k.json"))
    texts = {
        n: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for n, ids in chunks
    }
    assert texts == clean | {
        202: f"{random_text(150, 202)}()",
        203: f"[]{random_text(150, 203)}",
        204: f"{random_text(150, 204)} <EMAIL>",
    }


@pytest.mark.parametrize(
    "stage, expected",
    [
        ("quality", EDGE_CASE_ROWS),
        ("near_duplicates", [*EDGE_CASE_ROWS[:5], EDGE_CASE_ROWS[6]]),
        ("repeated_passages", [*EDGE_CASE_ROWS[:4], EDGE_CASE_ROWS[6]]),
        ("personal_data", [*EDGE_CASE_ROWS[:6], (5, "<EMAIL>")]),
    ],
)
def test_stage_preserves_schema_for_edge_case_documents(
    spark, tmp_path, stage, expected
):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    filtered_df = FILTERS[stage](spark, docs_df, write_corpus(tmp_path))
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_tuples(filtered_df, "doc_id", "text", "n_chars", "row") == [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in expected
    ]


def test_packs_all_edge_case_documents(spark):
    packed_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_ROWS), "unused"
    )
    assert collect_tuples(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in EDGE_CASE_ROWS
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0


def test_fitted_quality_stage_handles_edge_case_documents(spark, tmp_path):
    rows = [(n, random_text(60 + n % 10 * 40, n)) for n in range(10, 110)]
    clean = rows[:60]
    spam = [(n, text.upper().replace(" ", "!!! $$$ ")) for n, text in rows[60:]]
    labels = [(n, int(n < 70), 0) for n, _ in clean + spam]
    docs_df = documents(spark, EDGE_CASE_ROWS + clean + spam)
    data_dir = write_corpus(tmp_path, labels=labels)
    retained_ids = collect_tuples(
        FILTERS["quality"](spark, docs_df, data_dir), "doc_id"
    )
    assert [n for n, in retained_ids if n not in (None, 1, 2, 5)] == [
        3,
        4,
        4,
        *range(10, 70),
    ]
    assert ((1,) in retained_ids) == ((2,) in retained_ids)


def test_missing_tokenizer_dir_raises_before_any_stage_runs(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "unread")
