"""NumPy helpers for processing Arrow batches inside tasks with bounded memory."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Fixed size added to each row, so that rows with empty text still count toward the chunk limit.
_ROW_OVERHEAD_BYTES = 64


def split_batches(
    batches: Batches, column: str, max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into non-empty chunks of about `max_bytes` in `column`."""
    for batch in batches:
        if len(batch):
            row_sizes = pc.binary_length(batch[column]).to_numpy() + _ROW_OVERHEAD_BYTES
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(row_sizes) // max_bytes)) + 1
            )
            for start, end in pairwise([0, *split_points, len(batch)]):
                yield batch.slice(start, end - start)
    _release_memory()


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group spans two batches."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        if last_group_start := group_offsets(pending, keys)[-2]:
            yield pending.slice(0, last_group_start)
            pending = pending.slice(last_group_start)
    if pending is not None:
        yield pending
    _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory so idle Python workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    """Return the start offset of each run of equal integer `keys`, then the batch length."""
    is_run_start = run_start_mask(*(batch[key].to_numpy() for key in keys))
    return [*np.flatnonzero(is_run_start).tolist(), len(batch)]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the value offsets into them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def split_words(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace, returning the flattened words and the word count of each string."""
    # Trim first: Arrow's splitter reads out of bounds when the data ends in whitespace.
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(strings))
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), np.diff(
        lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string. All strings must be non-empty."""
    data, offsets = flatten_bytes(strings)
    return np.add.reduceat(
        mix64(concat_ranges(0, np.diff(offsets)) << 8 | data), offsets[:-1]
    )
