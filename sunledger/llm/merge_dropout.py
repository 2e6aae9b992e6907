"""SentencePiece encoding and decoding with seeded BPE-dropout (Provilkov et al., 2020).

A text starts as single characters. A priority queue holds every adjacent pair that would form a
piece, ordered by best score and then leftmost position. The top pair is popped and merged unless
it is dropped, based on a hash of the seed, document id, position and piece. Without dropout this
is the model's own segmentation; with dropout, the same seed gives the same ids on every run.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sunledger.llm import batches as arrays
from sunledger.llm.corpus import select_texts, read_tokenizer_file

_SPACE_MARKER = "\u2581"
_ID_BITS = 20
_NO_MERGE = np.iinfo(np.int32).max
# Segments up to these lengths are merged in vectorized batches; longer ones use a heap.
_WIDTHS = (4, 8, 16, 64)
_CHUNK_BYTES = 1 << 18


class PairHashTable:
    """An open-addressing hash table from id pairs to ids, with vectorized NumPy lookups."""

    def __init__(self, entries: dict[tuple[int, int], int]):
        self._bits = (8 * len(entries)).bit_length() or 1
        self._slots = np.full((1 << self._bits) + len(entries), -1)
        keys = np.array([left << _ID_BITS | right for left, right in entries], np.int64)
        for slot, key, value in zip(
            self._home(keys).tolist(), keys.tolist(), entries.values()
        ):
            while self._slots[slot] >= 0:
                slot += 1
            self._slots[slot] = key << _ID_BITS | value

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id for each pair, or -1 if the pair is not in the table."""
        keys = left.astype(np.int64) << _ID_BITS | right
        slots = self._home(keys)
        entries = self._slots[slots]
        collisions = np.flatnonzero((entries >= 0) & (entries >> _ID_BITS != keys))
        while len(collisions):
            slots[collisions] += 1
            entries[collisions] = probed = self._slots[slots[collisions]]
            collisions = collisions[
                (probed >= 0) & (probed >> _ID_BITS != keys[collisions])
            ]
        return np.where(entries >= 0, entries & ((1 << _ID_BITS) - 1), -1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)


@dataclass(frozen=True)
class SentencePieceBPEModel:
    """Lookup tables for a SentencePiece BPE model."""

    ids: dict[bytes, int]
    spellings: list[bytes]
    # The rank of each id's score. The last entry is a sentinel for pairs that form no piece.
    ranks: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    merges: PairHashTable
    # Character pairs that are adjacent in some piece. No merge crosses any other pair.
    neighbours: PairHashTable

    @classmethod
    def load(cls, path: str | None = None) -> SentencePieceBPEModel:
        """Load a model. Lossless encoding requires byte fallback and no normalization."""
        model = SentencePieceProcessor(
            model_proto=read_tokenizer_file(path, "piece_bpe_32k.model")
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = "A  \ufb01"
        preserves_text = model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARKER
        )
        if not (preserves_text and all(map(model.is_byte, byte_ids))):
            raise ValueError(
                "The model must fall back on bytes and only add a leading space"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        ids = {model.id_to_piece(i).replace(_SPACE_MARKER, " "): i for i in normal_ids}
        spellings = {i: piece.encode() for piece, i in ids.items()}
        spellings |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        character_ids = np.full(sys.maxunicode + 1, -1, np.int32)
        merges, neighbours = {}, {}
        for piece, i in ids.items():
            if len(piece) == 1:
                character_ids[ord(piece)] = i
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]], ids[piece[split:]]] = i
                if piece[split - 1] in ids and piece[split] in ids:
                    neighbours[ids[piece[split - 1]], ids[piece[split]]] = i
        _, ranks = np.unique(
            [-model.get_score(i) for i in range(len(model))], return_inverse=True
        )
        return cls(
            {piece.encode(): i for piece, i in ids.items()},
            [spellings.get(i, b"") for i in range(len(model))],
            np.append(ranks, _NO_MERGE).astype(np.int32),
            character_ids,
            np.array(byte_ids, np.int32),
            PairHashTable(merges),
            PairHashTable(neighbours),
        )


def encode(
    docs: DataFrame, model: SentencePieceBPEModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each row's full text, returning `doc_id`, `ids` and a `lossless` round-trip flag.

    Each merge is skipped with probability `dropout`. The token ids depend only on the text,
    `doc_id` (which may be null) and `seed` (e.g. the epoch), so duplicate rows get the same ids.
    Null and empty texts produce no ids. Out-of-vocabulary characters fall back to bytes, as does
    a literal U+2581, the model's space marker. An empty input produces no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    keyed = select_texts(docs).withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
    schema = "doc_id long, ids array<int>, lossless boolean"
    return keyed.mapInArrow(
        partial(_encode_batches, model=model, dropout=dropout), schema
    )


def decode(encoded: DataFrame, model: SentencePieceBPEModel) -> DataFrame:
    """Decode each row's `ids`, in any segmentation, and return `doc_id` and `text`.

    A null list is treated as empty. Null and control ids produce no text, out-of-vocabulary ids
    raise an error, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_fn = partial(_decode_batches, spellings=model.spellings)
    return encoded.select("doc_id", "ids").mapInArrow(
        decode_fn, "doc_id long, text string"
    )


def _encode_batches(
    batches: arrays.Batches, model: SentencePieceBPEModel, dropout: float
) -> Iterator[pa.RecordBatch]:
    vocab = pa.array(model.spellings, pa.binary())
    for chunk in arrays.split_batches(batches, "text", _CHUNK_BYTES):
        ids = _Segmentation(chunk, model, dropout).ids()
        lossless = pc.equal(_detokenize(ids, vocab), chunk["text"])
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": ids, "lossless": lossless}
        )


def _decode_batches(
    batches: arrays.Batches, spellings: list[bytes]
) -> Iterator[pa.RecordBatch]:
    vocab = pa.array(spellings, pa.binary())
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": _detokenize(batch["ids"], vocab)}
        )


def _detokenize(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    piece_lists = (
        vocab.take(row.values) if row.is_valid else vocab[:0] for row in id_lists
    )
    joined = (
        arrays.flatten_bytes(row)[0].tobytes().removeprefix(b" ") for row in piece_lists
    )
    return pa.array((text.decode(errors="replace") for text in joined), pa.string())


class _Segmentation:
    """The symbols of a batch of texts, treated as one linked list that shrinks with each merge."""

    def __init__(
        self, rows: pa.RecordBatch, model: SentencePieceBPEModel, dropout: float
    ):
        self._model = model
        self._limit = np.uint64(dropout * 2**53)
        is_nonempty = pc.binary_length(rows["text"]).to_numpy() > 0
        data, offsets = arrays.flatten_bytes(rows["text"])
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        is_first_byte = data & 0xC0 != 0x80
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        char_ids = model.character_ids[code_points][np.cumsum(is_first_byte) - 1]
        symbol_offsets = np.flatnonzero(is_first_byte | (char_ids < 0))
        self._symbols = np.where(char_ids < 0, model.byte_ids[data], char_ids)[
            symbol_offsets
        ]
        self._bounds = symbol_offsets.searchsorted(
            offsets + arrays.lengths_to_offsets(is_nonempty)
        )
        lengths = np.diff(self._bounds)
        positions = arrays.concat_ranges(0, lengths) << _ID_BITS
        self._keys = np.repeat(rows["key"].to_numpy(), lengths) ^ positions

    def ids(self) -> pa.ListArray:
        symbols = self._symbols
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = self._model.neighbours.get(symbols[:-1], symbols[1:]) < 0
        is_boundary[self._bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
            in_bucket = (prev_width < lengths) & (lengths <= width)
            self._merge_side_by_side(starts[in_bucket], lengths[in_bucket], width)
        for segment in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_by_heap(boundaries[segment], boundaries[segment + 1])
        remaining = np.flatnonzero(symbols >= 0)
        return arrays.list_array(
            symbols[remaining], remaining.searchsorted(self._bounds)
        )

    def _survives(self, indices: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return (
            arrays.mix64(self._keys[indices] ^ piece_ids) >> np.uint64(11)
            >= self._limit
        )

    def _merge_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge segments as rows of `width` cells, popping every row's best pair at each step."""
        merges = self._model.merges
        ranks = self._model.ranks
        indices = arrays.concat_ranges(starts, lengths)
        cells = arrays.concat_ranges(np.arange(len(starts)) * width, lengths)
        # A sentinel cell represents "no neighbour". It holds a byte token, which never merges.
        sentinel = len(starts) * width
        symbols = np.full(sentinel + 1, self._model.byte_ids[0])
        symbols[cells] = self._symbols[indices]
        next_idx = np.arange(1, sentinel + 2)
        prev_idx = np.arange(-1, sentinel)
        next_idx[width - 1 :: width], prev_idx[::width], next_idx[sentinel] = (
            sentinel,
            sentinel,
            sentinel,
        )
        piece_ids = np.full(sentinel + 1, -1, np.int32)
        piece_ids[cells] = merges.get(symbols[cells], symbols[next_idx[cells]])
        pair_ranks = ranks[piece_ids]

        segments = np.arange(len(starts))
        while len(segments):
            columns = (
                pair_ranks[:sentinel]
                .reshape(-1, width)
                .take(segments, axis=0)
                .argmin(axis=1)
            )
            best = segments * width + columns
            pending = np.flatnonzero(pair_ranks[best] != _NO_MERGE)
            segments, best = segments[pending], best[pending]
            pair_ranks[best] = _NO_MERGE
            left = best[
                self._survives(starts[segments] + columns[pending], piece_ids[best])
            ]
            right = next_idx[left]
            before, after = prev_idx[left], next_idx[right]
            symbols[left], symbols[right], pair_ranks[right] = (
                piece_ids[left],
                -1,
                _NO_MERGE,
            )
            next_idx[left], prev_idx[after] = after, left
            for first, second in ((before, left), (left, after)):
                piece_ids[first] = merged_ids = merges.get(
                    symbols[first], symbols[second]
                )
                pair_ranks[first] = ranks[merged_ids]
        self._symbols[indices] = symbols[cells]

    def _merge_by_heap(self, start: int, end: int) -> None:
        model, size = self._model, end - start
        pieces = [*(model.spellings[i] for i in self._symbols[start:end]), None]
        next_idx = list(range(1, size + 2))
        prev_idx = list(range(-1, size))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if pieces[left] and pieces[right]:
                piece_id = model.ids.get(pieces[left] + pieces[right])
                if piece_id is not None:
                    heapq.heappush(
                        heap, (int(model.ranks[piece_id]), left, right, piece_id)
                    )

        for left in range(size - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, piece_id = heapq.heappop(heap)
            merged = pieces[left] and pieces[right] and pieces[left] + pieces[right]
            if (
                merged == model.spellings[piece_id]
                and self._survives([start + left], piece_id)[0]
            ):
                pieces[left], pieces[right] = merged, None
                self._symbols[start + left], self._symbols[start + right] = piece_id, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
