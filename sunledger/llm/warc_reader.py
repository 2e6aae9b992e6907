"""Reader for Zstandard WARC archives (ISO 28500 and the IIPC's Zstandard format for it).

An archive may start with a skippable frame containing its dictionary, which may itself be
compressed. Each record is one frame. Other skippable frames are extensions and are ignored.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from sunledger.llm.batches import Batches
from sunledger.sources.arrow import arrow_schema
from sunledger.sources.blocks import merge_segments_into_blocks, read_segments

RECORD_SCHEMA = (
    "archive string, offset long, error string, record_type string, headers map<string, string>,"
    " payload binary, payload_bytes long, payload_digest string"
)
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
# Spark's maximum value size, so anything passed to `write_archives` can be read back.
MAX_RECORD_BYTES = (1 << 31) - 1
WINDOW_BYTES = 1 << 20

_FILE_GLOBS = ("*.warc.zst", "part-*.txt")
# The shaded Hadoop client bundled with Spark only recognizes the second name for this option.
_PASSTHROUGH_EXTENSION_OPTIONS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)
# Spark reads a file as segments delimited by this byte, the first of every record's frame.
_LINE_SEPARATOR = zstandard.FRAME_HEADER[:1]
_SKIPPABLE_MAGICS = {
    (0x184D2A50 + variant).to_bytes(4, "little") for variant in range(16)
}
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
# Headers the standard requires on every record, and on specific record types.
_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length: *(\d{1,18})\b", re.IGNORECASE
)
_BATCH_BYTES = 4 << 20


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    window_bytes: int = WINDOW_BYTES,
) -> DataFrame:
    """Read `*.warc.zst` and `part-*.txt` files at or below `path`, one `RECORD_SCHEMA` row per record.

    Names in `headers` are lowercased. `payload` is the record block without any HTTP header, and
    `payload_bytes` and `payload_digest` (hex SHA-1) describe it. For a revisit record they
    describe the referenced payload, if the record declares them.

    A record that is corrupt, invalid or larger than `max_record_bytes` produces a row with only
    `archive`, `offset` and `error`, and reading resumes at the next frame. An empty archive
    produces no rows.

    Archives of any size are streamed through the session's file systems. Each is read by a single
    task, because its records need the dictionary at the start of the file. The task buffers
    `window_bytes` at a time, or one frame if that is larger.
    """
    segments = reduce(
        DataFrame.union,
        (_read_raw_chunks(spark, path, file_glob) for file_glob in _FILE_GLOBS),
    )
    read_partition = partial(
        _read_batches,
        schema=arrow_schema(RECORD_SCHEMA),
        limit=max_record_bytes,
        window=window_bytes,
    )
    return segments.mapInArrow(read_partition, RECORD_SCHEMA)


def _read_raw_chunks(spark: SparkSession, path: str, file_glob: str) -> DataFrame:
    """Read files with Hadoop's pass-through codec so Spark does not decompress or split them."""
    options = {
        "pathGlobFilter": file_glob,
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        **dict.fromkeys(_PASSTHROUGH_EXTENSION_OPTIONS, file_glob.partition("*")[2]),
    }
    return read_segments(spark.read.options(**options), [path], _LINE_SEPARATOR)


class _ArchiveBuffer:
    """Forward-only buffer over a file's blocks that supports byte slicing from `offset` onwards."""

    def __init__(self, blocks: Iterator[bytes], length: int):
        self._blocks, self._length = blocks, length
        self.offset, self._held = 0, bytearray()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, part: slice) -> bytes:
        start = part.start - self.offset
        stop = min(part.stop, self._length) - self.offset
        while len(self._held) < stop and (block := next(self._blocks, None)):
            self._held += block
        return bytes(self._held[start:stop])

    def skip_to(self, offset: int) -> None:
        while offset - self.offset > len(self._held) and (
            block := next(self._blocks, None)
        ):
            self.offset, self._held = self.offset + len(self._held), bytearray(block)
        del self._held[: offset - self.offset]
        self.offset = offset

    def skip_to_next(self, marker: bytes) -> None:
        """Advance to the first `marker` starting after the current offset, or to the end of file."""
        self.skip_to(self.offset + 1)
        while (index := self._held.find(marker)) < 0 and (
            block := next(self._blocks, None)
        ):
            self.skip_to(self.offset + max(0, len(self._held) - len(marker)))
            self._held += block
        self.skip_to(self.offset + index if index >= 0 else self._length)


def _read_batches(
    batches: Batches, schema: pa.Schema, limit: int, window: int
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    files = groupby(
        merge_segments_into_blocks(batches, _LINE_SEPARATOR, window),
        itemgetter("uri", "file_size"),
    )
    for (uri, file_size), blocks in files:
        for record in _iter_records(
            _ArchiveBuffer(map(itemgetter("content"), blocks), file_size), limit
        ):
            rows.append(record | {"archive": uri})
            batch_bytes += len(record.get("payload", b"")) + 1024
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_records(archive: _ArchiveBuffer, limit: int) -> Iterator[dict]:
    decompressor = zstandard.ZstdDecompressor()
    while (offset := archive.offset) < len(archive):
        try:
            magic, end = archive[offset : offset + 4], _find_frame_end(archive, offset)
            if magic == DICTIONARY_MAGIC:
                decompressor = _create_dictionary_decompressor(
                    archive[offset + 8 : end], limit
                )
            elif magic == zstandard.FRAME_HEADER:
                record = _decompress(decompressor, archive[offset:end], limit)
                yield _parse_record(record) | {"offset": offset}
            archive.skip_to(end)
        except (ValueError, zstandard.ZstdError) as error:
            yield {"offset": offset, "error": str(error)}
            archive.skip_to_next(zstandard.FRAME_HEADER)


def _find_frame_end(archive: _ArchiveBuffer, start: int) -> int:
    """Return a frame's end offset, computed from its frame and block headers (RFC 8878)."""
    header = archive[start : start + 18]
    if header[:4] in _SKIPPABLE_MAGICS:
        end = start + 8 + int.from_bytes(header[4:8], "little")
    elif header.startswith(zstandard.FRAME_HEADER):
        end = start + zstandard.frame_header_size(header)
        is_last = False
        while not is_last and end <= len(archive):
            block_header = int.from_bytes(archive[end : end + 3], "little")
            is_last = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle_block else block_header >> 3)
        end += 4 * zstandard.get_frame_parameters(header).has_checksum
    else:
        raise ValueError("not a Zstandard frame")
    if end > len(archive):
        raise ValueError("the frame is cut off")
    return end


def _create_dictionary_decompressor(
    content: bytes, limit: int
) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress(zstandard.ZstdDecompressor(), content, limit)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, limit: int
) -> bytes:
    if zstandard.frame_content_size(frame) > limit:
        raise ValueError(f"the frame holds more than {limit} bytes")
    return decompressor.decompress(frame, max_output_size=limit)


def _parse_record(record: bytes) -> dict:
    warc_header, blank_line, body = record.partition(b"\r\n\r\n")
    version, *lines = _HEADER_FOLD_PATTERN.sub(" ", warc_header.decode()).split("\r\n")
    if version not in _SUPPORTED_VERSIONS or not blank_line:
        raise ValueError("no WARC header")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise ValueError("a header line has no field name")
    headers = {name.lower(): value.strip() for name, _, value in fields}
    record_type = headers.get("warc-type")
    for name in (*_REQUIRED_HEADERS, *_REQUIRED_HEADERS_BY_TYPE.get(record_type, ())):
        if not headers.get(name):
            raise ValueError(f"{name} is missing")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise ValueError("warc-date is no date")
    block = body[:-4]
    content_length = headers["content-length"]
    if not (
        body.endswith(b"\r\n\r\n")
        and content_length.isdecimal()
        and int(content_length) == len(block)
    ):
        raise ValueError("content-length does not match the block")
    _verify_digest(headers, "warc-block-digest", block)

    http_header, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(b"\r\n\r\n")
    if record_type == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        algorithm, digest = _parse_digest_header(headers, "warc-payload-digest")
        payload_bytes = length_match and int(length_match[1])
        sha1 = digest.hex() if algorithm == "sha1" else None
    else:
        _verify_digest(headers, "warc-payload-digest", payload)
        payload_bytes = len(payload)
        sha1 = hashlib.sha1(payload).hexdigest()
    return {
        "record_type": record_type,
        "headers": headers,
        "payload": payload,
        "payload_bytes": payload_bytes,
        "payload_digest": sha1,
    }


def _parse_digest_header(
    headers: dict[str, str], name: str
) -> tuple[str | None, bytes]:
    """Parse a base16 or base32 digest as (algorithm, value); algorithm is None if absent or unknown."""
    algorithm, _, encoded = headers.get(name, "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None, b""
    encoded = encoded.rstrip("=")
    if len(encoded) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(encoded)
    return algorithm, base64.b32decode(
        encoded + "=" * (-len(encoded) % 8), casefold=True
    )


def _verify_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    algorithm, digest = _parse_digest_header(headers, name)
    if algorithm and hashlib.new(algorithm, content).digest() != digest:
        raise ValueError(f"{name} does not match")
