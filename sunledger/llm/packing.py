"""Pack documents into training sequences with Sum-of-Squares bin packing (Csirik et al., 2006)."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from sunledger.llm import batches as arrays
from sunledger.llm.corpus import select_texts, read_tokenizer_file
from sunledger.llm.tokens import CachingWordEncoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DOCUMENTS_PER_SHARD = 16_384

_PIECE_IDENTITY_COLUMNS = ("doc_id", "piece", "start", "length", "ids", "ids_crc32")
_PLACEMENT_COLUMNS = ["sequence_id", "offset"]
_CHUNK_BYTES = 6 << 20


def tokenize_and_split(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces that fit a sequence.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset), `length` and `ids`
    (little-endian uint32). Only documents longer than `capacity` are split, and only their
    first piece may be shorter than `capacity`. `tokenizer` is a `tokenizers` JSON file.

    Null or empty text produces only `end_id`. Every row produces its own pieces, including
    duplicates and rows with a null ID. Long texts are encoded in full, so the text, its words
    and its token IDs must fit in task memory. Empty input returns no rows.
    """
    definition = read_tokenizer_file(tokenizer, DEFAULT_TOKENIZER)
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    return select_texts(docs).mapInArrow(
        partial(
            _tokenize_and_split_batches,
            definition=broadcast_definition,
            capacity=capacity,
            end_id=end_id,
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, n_documents: int, capacity: int = 1024) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, overwriting those columns if present.

    Pieces are hash-partitioned into shards of about `DOCUMENTS_PER_SHARD` documents so that all
    shards have the same length distribution. Each shard is packed in descending length order,
    with ties broken by `doc_id` and `piece`. Other columns pass through unchanged.
    A length that is null or outside 1 to `capacity` raises an error. Empty input returns no rows.
    """
    n_shards = max(1, math.ceil(n_documents / DOCUMENTS_PER_SHARD))
    piece_hash = F.xxhash64(
        *(name for name in _PIECE_IDENTITY_COLUMNS if name in pieces.columns)
    )
    sharded_df = pieces.drop(*_PLACEMENT_COLUMNS).select(
        F.struct("*").alias("row"), F.pmod(piece_hash, F.lit(n_shards)).alias("shard")
    )
    schema = StructType(
        [
            sharded_df.schema["row"],
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return (
        sharded_df.repartitionById(n_shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", F.desc("row.length"), "row.doc_id", "row.piece")
        .mapInArrow(
            partial(_pack_batches, capacity=capacity, n_shards=n_shards), schema
        )
        .select("row.*", *_PLACEMENT_COLUMNS)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated `ids` and the `offsets` of its pieces."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped_df.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared bin counts per gap (remaining capacity).

    A new bin is opened only when an item fits no open bin. Opening extra bins helps on an
    unbounded stream, but would leave them partially filled at the end of a shard.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_bins = 0
        self._bins: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the objective when a bin leaves or enters each gap size. Full bins are excluded.
        self._leave = np.full(capacity + 1, np.inf)
        self._enter = np.append(0, np.ones(capacity))

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin ID and offset. Ties go to the smallest gap."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A length of {length} does not fit a capacity of {self.capacity}"
            )
        cost_deltas = self._leave[length:] + self._enter[: self.capacity + 1 - length]
        gap = length + int(cost_deltas.argmin())
        if np.isinf(self._leave[gap]):
            gap, bin_id = self.capacity, self.n_bins
            self.n_bins += 1
        else:
            bin_id = self._bins[gap].pop()
            self._recount(gap)
        if gap > length:
            self._bins[gap - length].append(bin_id)
            self._recount(gap - length)
        return bin_id, self.capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._bins[gap])
        self._leave[gap] = 1 - 2 * count if count else np.inf
        self._enter[gap] = 1 + 2 * count


def _pack_batches(
    batches: arrays.Batches, capacity: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    packer = SumOfSquaresPacker(capacity)
    for batch in filter(len, batches):
        lengths = batch["row"].field("length").fill_null(0).to_pylist()
        bin_ids, offsets = np.array(
            [packer.place(length) for length in lengths], np.int64
        ).T
        sequence_ids = bin_ids * n_shards + batch["shard"].to_numpy()
        yield pa.record_batch(
            [batch["row"], sequence_ids, offsets], ["row", *_PLACEMENT_COLUMNS]
        )


def _tokenize_and_split_batches(
    batches: arrays.Batches, definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_buffer(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = CachingWordEncoder(tokenizer)
    for chunk in arrays.split_batches(batches, "text", _CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        token_counts = np.diff(offsets) + 1
        n_pieces = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_indices = arrays.concat_ranges(0, n_pieces)
        ends = (
            token_counts[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": arrays.binary_array(
                    ids_with_eos, arrays.lengths_to_offsets(lengths)
                ),
            }
        )
