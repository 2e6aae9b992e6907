"""FM-index (Ferragina and Manzini, 2000) over one shard of texts, with batched phrase search.

Each text is a sequence of positive symbols terminated by `END_SYMBOL`. A row is an index into the
suffix array of all texts. The index stores neither the texts nor the full suffix array, only the
Burrows-Wheeler transform (BWT), in a wavelet tree, and the text positions of a sample of the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sunledger.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask

END_SYMBOL = 0

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling.

    End symbols are ordered by position, so comparisons never continue into the next text. Each
    pass sorts only the suffixes that are still tied; in prose, only duplicated text stays tied
    beyond the first few passes.
    """
    size, is_end = len(symbols), symbols == END_SYMBOL
    codes = np.where(is_end, np.cumsum(is_end) - 1, symbols + np.int64(is_end.sum()))
    bit_width = max(1, int(codes.max()).bit_length())
    prefix_length = 63 // bit_width
    keys = np.zeros(size, np.int64)
    codes = np.pad(codes, (0, prefix_length))
    for step in range(prefix_length):
        keys = keys << bit_width | codes[step : step + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = tied_suffixes = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        tied_suffixes = tied_suffixes[order]
        is_run_start = run_start_mask(keys[order])
        suffix_array[rows] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(rows * is_run_start)
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows = rows[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class BitVector:
    """Packed bit vector with constant-time rank (the number of set bits before a position)."""

    def __init__(self, packed: bytes):
        self.packed = packed
        self._words = np.frombuffer(packed, "<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed.ljust(len(bits) // 64 * 8 + 8, b"\0"))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6].view(np.int64) >> (positions & 63) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        rank_in_word = np.bitwise_count(
            self._words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )
        return self._ones_before[word_indices] + rank_in_word


class WaveletTree:
    """Balanced wavelet tree, with the nodes of each level concatenated into one bit vector.

    A node holds the symbols that share a bit prefix, so its offset is the count of all smaller
    symbols. A root-to-leaf traversal therefore ends at that count plus the symbol's rank.
    """

    def __init__(self, levels: list[BitVector], counts: np.ndarray):
        self.levels, self.counts = levels, counts
        self._smaller = lengths_to_offsets(
            np.pad(counts, (0, (1 << len(levels)) - len(counts)))
        )

    @classmethod
    def of(cls, symbols: np.ndarray) -> WaveletTree:
        counts, levels = np.bincount(symbols), []
        sorted_symbols = np.repeat(np.arange(len(counts), dtype=symbols.dtype), counts)
        for shift in reversed(range((len(counts) - 1).bit_length())):
            goes_right, in_right_child = (
                values & 1 << shift != 0 for values in (symbols, sorted_symbols)
            )
            levels.append(BitVector.of(goes_right))
            next_level = np.empty_like(symbols)
            next_level[in_right_child] = symbols.compress(goes_right)
            next_level[~in_right_child] = symbols.compress(~goes_right)
            symbols = next_level
        return cls(levels, counts)

    def __len__(self) -> int:
        return int(self._smaller[-1])

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus the symbol's rank at a position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        prefix = np.zeros_like(positions)
        node_start = np.zeros_like(positions)
        for shift, level in zip(reversed(range(len(self.levels))), self.levels):
            goes_right = level[positions] if symbols is None else symbols >> shift & 1
            n_ones = level.rank(positions) - level.rank(node_start)
            child_offset = np.where(goes_right, n_ones, positions - node_start - n_ones)
            prefix = prefix << 1 | goes_right
            node_start = self._smaller[prefix << shift]
            positions = node_start + child_offset
        return positions


@dataclass(frozen=True)
class FMIndex:
    """FM-index holding the BWT (`preceding`), a mask of `sampled` rows and their text `positions`."""

    preceding: WaveletTree
    sampled: BitVector
    positions: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, sample_step: int) -> FMIndex:
        """Index `symbols`, sampling every `sample_step`-th position from the start of each text."""
        suffix_array = build_suffix_array(symbols)
        lengths = np.diff(np.flatnonzero(symbols == END_SYMBOL), prepend=-1)
        is_sampled = (concat_ranges(0, lengths) % sample_step == 0)[suffix_array]
        return cls(
            WaveletTree.of(symbols[suffix_array - 1]),
            BitVector.of(is_sampled),
            suffix_array[is_sampled],
        )

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase, using backward search.

        Phrases are slices of `symbols` given by `starts` and `lengths`. Negative symbols never match.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.preceding))
        active_phrases = np.flatnonzero(lengths > 0)
        suffix_length = 0
        while len(active_phrases):
            suffix_length += 1
            symbol = symbols[
                starts[active_phrases] + lengths[active_phrases] - suffix_length
            ]
            unmatched_phrases = active_phrases[symbol < 0]
            high[unmatched_phrases] = low[unmatched_phrases]
            active_phrases = active_phrases[symbol >= 0]
            symbol = symbol[symbol >= 0]
            for bound in (low, high):
                bound[active_phrases] = self.preceding.sorted_place(
                    bound[active_phrases], symbol
                )
            has_match = low[active_phrases] < high[active_phrases]
            active_phrases = active_phrases[
                has_match & (lengths[active_phrases] > suffix_length)
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled[rows]
            positions[pending[is_sampled]] = (
                self.positions[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = self.preceding.sorted_place(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps += 1
        return positions
