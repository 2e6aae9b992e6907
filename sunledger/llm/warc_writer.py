"""Writer that archives web pages as Zstandard WARC files, deduplicating payloads."""

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.batches import Batches, split_batches
from sunledger.llm.corpus import row_key
from sunledger.llm.warc_reader import DICTIONARY_MAGIC
from sunledger.operators.skew import salted_join
from sunledger.sources.workspace import materialized

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION_LEVEL = 3
_DICTIONARY_BYTES = 64 << 10
_TRAINING_RECORDS = 256
_TRAINING_RECORD_BYTES = 8192
# Spark's text writer appends a separator to every row, so use an empty skippable frame for it.
_EMPTY_SKIPPABLE_FRAME = (0x184D2A50).to_bytes(8, "little").decode()


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    archive_bytes: int = 16 << 20,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to Zstandard archives in a new directory.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest
    id becomes a response record and the rest become revisit records that refer to it. Each file
    holds about `archive_bytes` of payloads and a dictionary trained on them. Files are committed
    by Spark's own writer, so losing an executor leaves no partial or duplicate archives. They
    keep that writer's `part-*.txt` names, which `read_archives` accepts.

    Null html becomes an empty payload, and a null or empty url becomes `about:blank`. Rows tied
    for the largest id are all responses. A null id sorts below any other. Long pages are not
    truncated, and empty input produces an archive with no records.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("row_key", row_key("page_id", "payload"))
    # Short payloads use their row key as the join key, so they match no other page and avoid skew.
    is_dedup_eligible = F.length("payload") >= min_revisit_bytes
    content_key = F.when(is_dedup_eligible, F.unhex(F.sha2("payload", 256))).otherwise(
        F.col("row_key")
    )
    rows = rows.withColumn("content", content_key)
    content_groups = rows.groupBy("content").agg(
        F.count("*").alias("count"),
        F.max(F.struct("page_id", "row_key")).alias("original"),
    )
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    archive_partition = partial(
        _build_archives,
        date=f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
    )

    with materialized(content_groups.filter("count > 1")) as duplicates:
        joined = salted_join(
            rows, duplicates, ["content"], "left", ["row_key"], counts=duplicates
        )
        is_revisit = F.col("original.row_key") != F.col("row_key")
        original_record_id = _build_record_id(
            F.col("original.page_id"), F.col("original.row_key")
        )
        records = joined.select(
            _build_record_id(F.col("page_id"), F.col("row_key")).alias("record_id"),
            F.when(is_revisit, original_record_id).alias("refers_to"),
            "url",
            "payload",
        )
        archives = records.mapInArrow(archive_partition, "archive binary")
        writer = archives.select(F.col("archive").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(
            path, "none", lineSep=_EMPTY_SKIPPABLE_FRAME
        )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by `write_archives`, or null if it has none."""
    return F.regexp_extract(record_id, r"^<urn:page:\w+:(-?\d+)>$", 1).try_cast("long")


def _build_record_id(page_id: Column, key: Column) -> Column:
    return F.concat(
        F.concat_ws(":", F.lit("<urn:page"), F.hex(key), page_id), F.lit(">")
    )


def _build_archives(
    batches: Batches, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "payload", archive_bytes):
        columns = (column.to_numpy(zero_copy_only=False) for column in chunk.columns)
        records = [_serialize_record(*row, date) for row in zip(*columns)]
        yield pa.record_batch({"archive": [_compress_archive(records)]})


def _serialize_record(
    record_id: str, refers_to: str | None, url: str | None, payload: bytes, date: str
) -> bytes:
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(payload)
    block = http_header if refers_to else http_header + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Refers-To": refers_to,
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def _compress_archive(records: list[bytes]) -> bytes:
    """Return a dictionary frame (omitted if too few records to train one) and a frame per record."""
    sampled_records = records[:: -(-len(records) // _TRAINING_RECORDS)]
    samples = [record[:_TRAINING_RECORD_BYTES] for record in sampled_records]
    dictionary_size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_size, samples, k=200, d=8, f=16, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    else:
        compressed_dictionary = zstandard.compress(dictionary.as_bytes())
        dictionary_frame = (
            DICTIONARY_MAGIC
            + len(compressed_dictionary).to_bytes(4, "little")
            + compressed_dictionary
        )
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_checksum=True
    )
    return b"".join([dictionary_frame, *map(compressor.compress, records)])
