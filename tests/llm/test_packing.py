"""Tests that chunks preserve the tokenizer's ids and pack into contiguous, nearly full sequences."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sunledger.llm import jobs, packing
from sunledger.llm.corpus import read_tokenizer_file
from sunledger.llm.tokens import CachingWordEncoder
from tests.llm.support import documents, sort_rows, random_text, read_stored_rows
from tests.support import collect_tuples

FRAGMENTS = [*"  \n\n\t\r,.'a1é×Я中😀\xa0\x85\x1c", "The", "'s", "<|endoftext|>"]


def load_tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_buffer(read_tokenizer_file(None, name))


def expected_chunks(rows, capacity):
    encode = load_tokenizer().encode
    for doc_id, text in rows:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def sequence_lengths(packed_df):
    totals = []
    placements = collect_tuples(packed_df, "sequence_id", "offset", "length")
    for _, chunks in groupby(placements, lambda placement: placement[0]):
        _, offsets, lengths = zip(*chunks)
        assert offsets == (0, *accumulate(lengths))[:-1]
        totals.append(sum(lengths))
    return totals


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_word_encoder_matches_tokenizer(name):
    rng = random.Random(1)
    tokenizer = load_tokenizer(name)
    encoder = CachingWordEncoder(tokenizer)
    for batch_size in (10_000, 1, 10_000):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:end].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    rng = random.Random(2)
    packer = packing.SumOfSquaresPacker(20)
    gaps = []
    for length in (rng.randint(1, 20) for _ in range(300)):
        candidates = [
            [*gaps[:i], gap - length, *gaps[i + 1 :]]
            for i, gap in enumerate(gaps)
            if gap >= length
        ] or [[*gaps, 20 - length]]
        bin_index, offset = packer.place(length)
        assert [*gaps, 20][bin_index] == 20 - offset
        gaps[bin_index : bin_index + 1] = [20 - offset - length]
        assert sum_of_squares(gaps) == min(map(sum_of_squares, candidates))


@pytest.mark.parametrize("length", [0, 21])
def test_packer_rejects_out_of_range_length(length):
    with pytest.raises(ValueError, match="does not fit"):
        packing.SumOfSquaresPacker(20).place(length)


def test_edge_case_rows_are_chunked_and_packed_across_shards(spark):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        random_text(50_000, 1),
        *["same"] * 40,
    ]
    rows = [*enumerate(texts), (99, "twice"), (99, "twice"), (None, random_text(70, 2))]
    chunks_df = packing.tokenize_and_split(documents(spark, rows), capacity=64)
    packed_df = packing.pack_pieces(chunks_df, 3 * packing.DOCUMENTS_PER_SHARD, 64)
    assert collect_tuples(packed_df, *chunks_df.columns) == sort_rows(
        expected_chunks(rows, 64)
    )
    lengths = sequence_lengths(packed_df)
    assert max(lengths) == 64

    sequences = dict(
        collect_tuples(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert [len(ids) // 4 for ids in sequences.values()] == lengths
    for sequence_id, offset, ids in collect_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id].startswith(ids, 4 * offset)


def test_job_achieves_high_packing_efficiency(spark, fleet):
    packed_df = jobs.sequence_packing(spark, fleet)
    chunks = expected_chunks(
        read_stored_rows(fleet, "documents", "doc_id", "text"), 1024
    )
    assert collect_tuples(packed_df, *packed_df.columns[:5]) == [
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    ]
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 1024
    assert np.mean(lengths) >= 0.99 * 1024


def test_packing_preserves_columns_of_any_name_and_type(spark):
    chunks_df = packing.tokenize_and_split(documents(spark, [(1, "one"), (2, None)]))
    packed_df = packing.pack_pieces(
        chunks_df.selectExpr("*", "map('k', doc_id) AS `a.b`"), 2
    )
    assert sorted((row.doc_id, row["a.b"]["k"]) for row in packed_df.collect()) == [
        (1, 1),
        (2, 2),
    ]
