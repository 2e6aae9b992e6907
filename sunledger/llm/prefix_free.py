"""Task-local suffix sorting with prefix-free parsing (Boucher et al., 2019).

A trigger is a window of text selected by its rolling hashes. A phrase extends from the start
of one trigger to the end of the next. No phrase contains a third trigger, so the phrase
suffixes that include the closing trigger form a prefix-free set. Text suffixes can therefore
be sorted by their phrase suffix first and by the remainder of the parse second.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunledger.llm import batches as arrays

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TriggerRule:
    """Trigger rule that guarantees a complete trigger in every string of `min_length` bytes.

    A window of half that length is a trigger if its minimum rolling hash is in the first or
    last position (a closed syncmer; Edgar, 2021). Unlike the usual `hash % p == 0` rule,
    this bounds phrase length on any input, including periodic text.
    """

    min_length: int

    @property
    def window(self) -> int:
        return self.min_length // 2

    @property
    def gram(self) -> int:
        """Size in bytes of the k-gram covered by each rolling hash."""
        return min(8, self.window // 2)

    def find(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, byte offset within the row, and fingerprint of every trigger."""
        data, offsets = arrays.flatten_bytes(strings)
        padded = np.concatenate([data, np.zeros(self.window + 8, np.uint8)])
        kgrams = np.ndarray(len(data) + self.window, "<u8", padded, strides=1)
        hashes64 = (kgrams & np.uint64((1 << 8 * self.gram) - 1)) * _HASH_MULTIPLIER
        hashes32 = (hashes64 >> np.uint64(32)).astype(np.uint32)

        max_offset = self.window - self.gram
        window_min, covered = hashes32, 0
        while covered < max_offset:
            step = min(covered + 1, max_offset - covered)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step
        is_syncmer = (window_min == hashes32[:-max_offset]) | (
            window_min == hashes32[max_offset:]
        )
        starts = np.flatnonzero(is_syncmer[: len(data)])
        rows = offsets.searchsorted(starts, "right") - 1
        in_bounds = starts + self.window <= offsets[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]

        fingerprints = np.zeros(len(starts), np.uint64)
        for kgram_offset in [*range(0, max_offset, self.gram), max_offset]:
            fingerprints = arrays.mix64(fingerprints ^ hashes64[starts + kgram_offset])
        return rows, starts - offsets[rows], fingerprints.astype(np.int64)


class PrefixFreeParse:
    """Phrase dictionary and parse for a set of contexts, each containing at least one trigger.

    A suffix is sorted only if it starts in a context's first phrase, at or before the trigger,
    and is at least as long as the comparison length.
    """

    def __init__(self, contexts: pa.Array, trigger_rule: TriggerRule):
        self._triggers = trigger_rule
        self._contexts = contexts.to_numpy(zero_copy_only=False)
        phrase_to_id: dict[bytes, int] = {}
        parse_chunks, phrase_counts = [], []
        for chunk in arrays.split_batches(
            [pa.record_batch({"context": contexts})], "context"
        ):
            phrases, n_phrases = self._phrases(chunk["context"])
            phrase_ids = (
                phrase_to_id.setdefault(phrase, len(phrase_to_id)) for phrase in phrases
            )
            parse_chunks.append(np.fromiter(phrase_ids, np.int32))
            phrase_counts.append(n_phrases)
        self.dictionary = sorted(phrase_to_id)
        ranks = np.argsort([phrase_to_id[phrase] for phrase in self.dictionary])
        self.parse = ranks[np.concatenate(parse_chunks)]
        self._bounds = arrays.lengths_to_offsets(np.concatenate(phrase_counts))

    def sorted_suffixes(
        self, min_length: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the suffix array in buckets, one per phrase suffix length.

        Each bucket holds the context indices and offsets of its suffixes in lexicographic order,
        and a mask of those that differ from their predecessor within `min_length` bytes. Suffixes
        in different buckets always differ, so buckets need not be merged or held in memory
        together. `min_length` defaults to that of the trigger rule and must not be smaller.
        """
        min_length = min_length or self._triggers.min_length
        head_ranks, head_indices = np.unique(
            self.parse[self._bounds[:-1]], return_inverse=True
        )
        phrases = [self.dictionary[rank] for rank in head_ranks]
        trigger_offsets = (
            np.array([len(phrase) for phrase in phrases])[head_indices]
            - self._triggers.window
        )
        tail_lengths = (
            np.array([len(context) for context in self._contexts]) - trigger_offsets
        )

        order = self._parse_suffix_array()
        head_indices = head_indices[order]
        trigger_offsets = trigger_offsets[order]
        tail_lengths = tail_lengths[order]
        lcp = self._common_prefixes(order, trigger_offsets, min_length)
        for prefix_length, phrase_ranks in enumerate(
            self._dictionary_suffix_ranks(phrases)
        ):
            parse_classes = np.cumsum(lcp < min_length - prefix_length)
            bucket = np.flatnonzero(
                (trigger_offsets >= prefix_length)
                & (tail_lengths >= min_length - prefix_length)
            )
            # A stable sort by dictionary rank keeps equal phrase suffixes in parse order.
            bucket = bucket[
                np.argsort(phrase_ranks[head_indices[bucket]], kind="stable")
            ]
            is_run_start = arrays.run_start_mask(
                phrase_ranks[head_indices[bucket]], parse_classes[bucket]
            )
            yield order[bucket], trigger_offsets[bucket] - prefix_length, is_run_start

    def _phrases(self, contexts: pa.Array) -> tuple[Iterator[bytes], np.ndarray]:
        data, offsets = arrays.flatten_bytes(contexts)
        rows, positions, _ = self._triggers.find(contexts)
        trigger_starts = offsets[rows] + positions
        row_bounds = rows.searchsorted(np.arange(len(contexts) + 1))
        starts = np.insert(trigger_starts, row_bounds[:-1], offsets[:-1]).tolist()
        ends = np.insert(
            trigger_starts + self._triggers.window, row_bounds[1:], offsets[1:]
        ).tolist()
        text = data.tobytes()
        return (text[start:end] for start, end in zip(starts, ends)), np.diff(
            row_bounds
        ) + 1

    def _parse_suffix_array(self) -> np.ndarray:
        """Return context indices sorted by the parse suffix that follows their first phrase."""
        tail_ranks = np.delete(self.parse, self._bounds[:-1]).astype(">u4")
        suffixes = arrays.binary_array(
            tail_ranks, self._bounds - np.arange(len(self._bounds))
        )
        return pc.sort_indices(suffixes).to_numpy().astype(np.int64)

    def _common_prefixes(
        self, order: np.ndarray, trigger_offsets: np.ndarray, width: int
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) array of the parse suffixes, capped at `width` bytes."""
        tails = (
            context[offset:]
            for context, offset in zip(self._contexts[order], trigger_offsets.tolist())
        )
        matrix = (
            np.fromiter(tails, f"S{width}", len(order))
            .view(np.uint8)
            .reshape(-1, width)
        )
        mismatches = matrix[1:] != matrix[:-1]
        return np.append(
            0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
        )

    def _dictionary_suffix_ranks(self, phrases: list[bytes]) -> Iterator[np.ndarray]:
        """Yield ranks of the phrase suffixes that start 0, 1, 2, ... bytes before the closing trigger.

        The order for each length is induced from the previous order and the prepended byte.
        """
        window = self._triggers.window
        data, offsets = arrays.flatten_bytes(pa.array(phrases, pa.binary()))
        trigger_offsets = np.diff(offsets) - window
        closing_triggers = pa.array(
            [phrase[-window:] for phrase in phrases], pa.binary()
        )
        ranks = pc.rank(closing_triggers, tiebreaker="dense").to_numpy()
        ranks = ranks.astype(np.min_scalar_type(len(phrases)))
        yield ranks
        for prefix_length in range(1, trigger_offsets.max() + 1):
            active_indices = np.flatnonzero(trigger_offsets >= prefix_length)
            prepended_bytes = data[
                offsets[active_indices]
                + trigger_offsets[active_indices]
                - prefix_length
            ]
            order = np.lexsort((ranks[active_indices], prepended_bytes))
            active_indices = active_indices[order]
            ranks[active_indices] = np.cumsum(
                arrays.run_start_mask(prepended_bytes[order], ranks[active_indices])
            )
            yield ranks
