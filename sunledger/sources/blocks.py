"""Read files of any size as bounded-size byte blocks using Spark's text source.

The text source assigns each task a byte range, decompresses by file extension, and uses the
session's file systems and credentials. It splits on every separator, so each task merges the
resulting segments back into blocks.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F


def read_segments(
    reader: DataFrameReader, paths: list[str], separator: bytes
) -> DataFrame:
    """Read all files under `paths` as delimited segments, each with its split's byte range."""
    text_df = reader.text(paths, lineSep=separator.decode(), recursiveFileLookup=True)
    return text_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.unix_millis("_metadata.file_modification_time").alias("modified"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("range_start"),
        F.col("_metadata.file_block_length").alias("range_size"),
        F.col("value").cast("binary").alias("piece"),
    )


def merge_segments_into_blocks(
    batches: Iterable[pa.RecordBatch], separator: bytes, block_bytes: int
) -> Iterator[dict]:
    """Merge the rows of `read_segments` into blocks of about `block_bytes`. Runs inside a task.

    Each block has the metadata columns of its byte range, its position in the file (`place`),
    whether it covers the entire file (`whole`), and its `content`. The content always ends with
    the separator, even if the file did not.
    """
    for metadata, groups in groupby(_group_segments_by_range(batches), itemgetter(0)):
        buffer, block_index = bytearray(), 0
        for _, segments in groups:
            segment_list = pa.ListArray.from_arrays(
                [0, len(segments)], segments.cast(pa.binary())
            )
            buffer += pc.binary_join(segment_list, separator)[0].as_buffer()
            buffer += separator
            while (
                separator_pos := buffer.find(separator, block_bytes, len(buffer) - 1)
            ) >= 0:
                end = separator_pos + len(separator)
                yield _build_block(metadata, block_index, buffer[:end], whole=False)
                del buffer[:end]
                block_index += 1
        whole = block_index == 0 and metadata["range_size"] == metadata["file_size"]
        yield _build_block(metadata, block_index, buffer, whole)


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches that each hold about `max_bytes` of `content`."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row["content"])
        if buffered_bytes >= max_bytes:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _build_block(
    metadata: dict, block_index: int, content: bytearray, whole: bool
) -> dict:
    position = {"range_start": metadata["range_start"], "number": block_index}
    return {**metadata, "place": position, "whole": whole, "content": bytes(content)}


def _group_segments_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Array]]:
    """Yield `(metadata, segments)` for each file byte range in each batch."""
    for batch in filter(len, batches):
        uris, starts = batch["uri"], batch["range_start"]
        is_new_range = pc.or_(
            pc.not_equal(uris[1:], uris[:-1]), pc.not_equal(starts[1:], starts[:-1])
        )
        boundaries = np.flatnonzero(is_new_range.to_numpy(zero_copy_only=False)) + 1
        metadata = batch.drop_columns("piece")
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield metadata.slice(start, 1).to_pylist()[0], batch["piece"][start:end]
