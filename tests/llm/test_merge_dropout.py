"""Tests that BPE ids match SentencePiece without dropout, and vary but stay lossless with it."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from sunledger.llm import jobs, merge_dropout
from sunledger.llm.batches import mix64
from sunledger.llm.corpus import read_tokenizer_file
from sunledger.llm.merge_dropout import SentencePieceBPEModel, decode, encode
from sunledger.sources.arrow import create_small_dataframe
from tests.llm.support import documents, random_text
from tests.support import collect_tuples

FRAGMENTS = [*"   \n\t\0.,aé中😀𐍈ﬁ①", "the", "tion", "====", "<s>", "<0x41>"]
RNG = random.Random(1)
TEXTS = [
    *("".join(RNG.choices(FRAGMENTS, k=RNG.randrange(30))) for _ in range(1500)),
    *(
        None,
        "",
        " ",
        " " * 200,
        "a" * 5000,
        random_text(300, 1).replace(" ", ""),
        random_text(100_000, 2),
    ),
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceBPEModel.load()


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_proto=read_tokenizer_file(None, "piece_bpe_32k.model")
    )


def encode_and_decode(spark, model, texts, **options):
    """Return the token ids and decoded texts, asserting that every row is flagged lossless."""
    encoded_df = encode(documents(spark, enumerate(texts)), model, **options)
    _, ids, lossless = zip(*collect_tuples(encoded_df, *encoded_df.columns))
    assert all(lossless)
    return list(ids), [
        text for _, text in collect_tuples(decode(encoded_df, model), "doc_id", "text")
    ]


def test_ids_match_sentencepiece_without_dropout(spark, model, processor):
    ids, _ = encode_and_decode(spark, model, TEXTS, dropout=0)
    assert ids == [processor.encode(text or "") for text in TEXTS]


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1])
def test_encoding_round_trips_with_dropout(spark, model, processor, dropout):
    texts = [text or "" for text in (*TEXTS, "▁a ▁", "\ufeff")]
    ids, decoded = encode_and_decode(spark, model, texts, dropout=dropout)
    assert decoded == texts
    assert processor.decode(ids[: len(TEXTS)]) == texts[: len(TEXTS)]


def test_segmentation_is_determined_by_seed_key_and_dropout(spark, model):
    def encode_ids(**options):
        return encode_and_decode(spark, model, [random_text(500, 3)] * 2, **options)[0]

    first, second = encode_ids()
    assert first != second
    assert encode_ids() == [first, second]
    assert encode_ids(seed=1)[0] != first
    lengths = [len(encode_ids(dropout=dropout)[0]) for dropout in (0, 0.1, 0.5, 1)]
    assert lengths == sorted(set(lengths))
    assert lengths[-1] == len(random_text(500, 3)) + 1


def test_vectorized_merges_match_heap_merges(spark, model, monkeypatch):
    texts = [*TEXTS[:300], random_text(2000, 4)]
    vectorized_result = encode_and_decode(spark, model, texts, dropout=0.3)
    monkeypatch.setattr(merge_dropout, "_WIDTHS", (1,))
    assert encode_and_decode(spark, model, texts, dropout=0.3) == vectorized_result


def test_duplicate_rows_with_null_keys_get_identical_ids(spark, model):
    docs_df = documents(spark, [(None, random_text(99, 5))] * 3)
    assert encode(docs_df, model).distinct().count() == 1


def test_decode_handles_nulls_control_tokens_and_invalid_utf8(spark, model, processor):
    invalid_byte_id, word_id = processor.piece_to_id(["<0xFF>", "▁the"])
    rows = enumerate([None, [1, word_id, None, 2], [invalid_byte_id]])
    decoded_df = decode(
        create_small_dataframe(spark, rows, "doc_id long, ids array<int>"), model
    )
    assert collect_tuples(decoded_df, "doc_id", "text") == [
        (0, ""),
        (1, "the"),
        (2, "\ufffd"),
    ]


def test_job_is_lossless(spark, fleet):
    assert set(
        collect_tuples(jobs.sentencepiece_dropout(spark, fleet), "lossless")
    ) == {(True,)}


def test_dropout_matches_naive_implementation(spark, model, processor):
    def naive_encode(text, key):
        symbols = list(enumerate(f" {text}".replace(" ", "\u2581")))
        dropped_merges = set()
        while True:
            candidates = [
                (-processor.get_score(piece_id), offset, i, piece_id, left)
                for i, ((offset, left), (_, right)) in enumerate(
                    zip(symbols, symbols[1:])
                )
                if (piece_id := processor.piece_to_id(left + right))
                != processor.unk_id()
                and (offset, piece_id, left) not in dropped_merges
            ]
            if not candidates:
                return [processor.piece_to_id(symbol) for _, symbol in symbols]
            _, offset, i, piece_id, left = min(candidates)
            if mix64(np.array([key ^ offset << 20 ^ piece_id]))[0] / 2**64 < 0.3:
                dropped_merges.add((offset, piece_id, left))
            else:
                symbols[i : i + 2] = [(offset, processor.id_to_piece(piece_id))]

    texts = [random_text(30, n) for n in range(20)] + [
        random_text(40, 0).replace(" ", "")
    ]
    keys = collect_tuples(
        spark.range(len(texts)).selectExpr("id", "xxhash64(0, id) key"), "id", "key"
    )
    ids, _ = encode_and_decode(spark, model, texts, dropout=0.3)
    assert ids == [naive_encode(text, key) for text, (_, key) in zip(texts, keys)]
