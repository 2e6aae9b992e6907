"""Tests for lossless WARC round trips. All pages and corrupt records are synthetic."""

import hashlib
import io
import random

import pytest
import zstandard

from sunledger.llm import jobs
from sunledger.llm.warc_reader import DICTIONARY_MAGIC, WINDOW_BYTES, read_archives
from sunledger.llm.warc_writer import write_archives
from tests.llm.support import sort_rows, random_text, create_corpus_df, write_corpus
from tests.support import collect_dicts, collect_tuples

PAGES = [
    (n, f"https://example.com/{n}", f"<html>{random_text(200, n)}</html>")
    for n in range(300)
]


def make_warc_record(block=b"hello", version="WARC/1.0", **header_overrides):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Target-URI": "https://example.com/",
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in header_overrides.items()}
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"{version}\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def make_skippable_frame(magic, content):
    return magic + len(content).to_bytes(4, "little") + content


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    at_limit = "é" * 500
    below_limit = "x" * 999
    long_html = random_text(300_000, 1)
    embedded_markers = "\r\n\r\nWARC/1.1\r\n\0(\xb5/\xfd" * 99
    cases = [
        *((n, at_limit, 60) for n in (None, -5, *range(60))),
        *[(60, at_limit, None)] * 2,
        *(
            (61, below_limit, None),
            (62, below_limit, None),
            (63, None, None),
            (64, "", None),
        ),
        *(
            (65, long_html, None),
            (65, embedded_markers, None),
            (None, "y" * 2000, None),
        ),
    ]
    urls = [None, "", "https://example.com/ä b\r\nWARC-Type: revisit"]
    pages = [(page_id, urls[n % 3], html) for n, (page_id, html, _) in enumerate(cases)]
    result_df = jobs.archive_pages(spark, write_corpus(tmp_path, pages=pages))

    def make_expected_row(page_id, html, original_id):
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            original_id,
            None,
        )

    assert collect_tuples(result_df, *result_df.columns) == sort_rows(
        make_expected_row(*case) for case in cases
    )


def test_archives_embed_dictionary_and_decompress_with_zstandard(spark, tmp_path):
    write_archives(
        create_corpus_df(spark, "pages", PAGES),
        f"{tmp_path}/out",
        archive_bytes=100_000,
    )
    archives = [path.read_bytes() for path in tmp_path.glob("out/part-*")]
    assert len(archives) > 3
    for archive in archives:
        assert archive.startswith(DICTIONARY_MAGIC)
        dictionary_end = 8 + int.from_bytes(archive[4:8], "little")
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8:dictionary_end])
        )
        reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
            io.BytesIO(archive)
        )
        assert reader.readall().startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    payloads = collect_tuples(read_archives(spark, f"{tmp_path}/out"), "payload")
    assert payloads == sorted((html.encode(),) for _, _, html in PAGES)


@pytest.mark.parametrize("store", [bytes, zstandard.compress])
@pytest.mark.parametrize("window", [WINDOW_BYTES, 1000])
def test_reads_third_party_archives(spark, tmp_path, store, window):
    dictionary = zstandard.train_dictionary(
        4096, [make_warc_record(html.encode()) for *_, html in PAGES]
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress
    blocks = [b"", bytes(400_000), random.Random(1).randbytes(300_000)]
    digests = {block: f"sha256:{hashlib.sha256(block).hexdigest()}" for block in blocks}
    frames = [
        compress(make_warc_record(b, WARC_Block_Digest=digests[b], X="a\r\n b"))
        for b in blocks
    ]
    dictionary_frame = make_skippable_frame(
        DICTIONARY_MAGIC, store(dictionary.as_bytes())
    )
    (tmp_path / "a.warc.zst").write_bytes(
        dictionary_frame + make_skippable_frame(b"Q*M\x18", b"note").join(frames)
    )
    records = collect_dicts(
        read_archives(spark, str(tmp_path), window_bytes=window), "offset"
    )
    assert [(row["payload"], dict(row["headers"])["x"]) for row in records] == [
        (block, "a b") for block in blocks
    ]


def test_reads_large_archives_from_mounted_directory(spark, mounted):
    write_archives(create_corpus_df(spark, "pages", PAGES), f"{mounted}/out")
    payloads = collect_tuples(
        read_archives(spark, f"{mounted}/out", window_bytes=1000), "payload"
    )
    assert payloads == sorted((html.encode(),) for _, _, html in PAGES)


def test_records_are_independent_of_partitioning_and_batch_size(
    spark, tmp_path, configure
):
    write_archives(
        create_corpus_df(spark, "pages", PAGES),
        f"{tmp_path}/out",
        archive_bytes=100_000,
    )
    archive = next(tmp_path.glob("out/part-*")).read_bytes()
    (tmp_path / "out" / "copy.warc.zst").write_bytes(archive)
    (tmp_path / "out" / "empty.warc.zst").touch()
    columns = ("archive", "offset", "error", "payload")
    baseline = collect_tuples(read_archives(spark, f"{tmp_path}/out"), *columns)
    assert len(baseline) > len(PAGES) and not any(error for _, _, error, _ in baseline)

    configure({"spark.sql.files.maxPartitionBytes": 2000})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    assert (
        collect_tuples(
            read_archives(spark, f"{tmp_path}/out", window_bytes=1), *columns
        )
        == baseline
    )


@pytest.mark.parametrize("tail", [b"", b"(", zstandard.FRAME_HEADER])
def test_preserves_frame_magic_bytes_in_payload(spark, tmp_path, tail):
    rng = random.Random(2)
    block = zstandard.FRAME_HEADER.join(rng.randbytes(20_000) for _ in range(9))
    frame = zstandard.compress(make_warc_record(block))
    assert frame.count(zstandard.FRAME_HEADER) > 1
    (tmp_path / "a.warc.zst").write_bytes(frame * 2 + tail)
    records_df = read_archives(spark, f"{tmp_path}/a.warc.zst", window_bytes=100)
    trailing_rows = [(2 * len(frame), None)] if tail else []
    assert collect_tuples(records_df, "offset", "payload") == [
        (0, block),
        (len(frame), block),
        *trailing_rows,
    ]


def test_reads_archive_larger_than_spark_value_size_limit(spark, tmp_path):
    frame = zstandard.compress(make_warc_record())
    padding_bytes = 20 << 20
    with open(tmp_path / "a b%20é.warc.zst", "wb") as sparse_file:
        for _ in range(110):
            sparse_file.write(frame + b"Q*M\x18" + padding_bytes.to_bytes(4, "little"))
            sparse_file.seek(padding_bytes, io.SEEK_CUR)
        sparse_file.write(frame)
    records = collect_tuples(read_archives(spark, str(tmp_path)), "offset", "payload")
    assert records == [
        (n * (len(frame) + 8 + padding_bytes), b"hello") for n in range(111)
    ]
    assert records[-1][0] > 1 << 31


@pytest.mark.parametrize("window", [WINDOW_BYTES, 7])
def test_reports_corrupt_records_and_continues_reading(spark, tmp_path, window):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid_frame = compress(make_warc_record())
    corrupt_frames = {
        "content-length does not match": compress(make_warc_record(Content_Length=4)),
        "does not match the block": compress(make_warc_record() * 2),
        "warc-record-id is missing": compress(make_warc_record(WARC_Record_ID=None)),
        "warc-profile is missing": compress(make_warc_record(WARC_Type="revisit")),
        "warc-date is no date": compress(make_warc_record(WARC_Date="yesterday")),
        "warc-payload-digest does not": compress(
            make_warc_record(WARC_Payload_Digest="sha1:" + "A" * 32)
        ),
        "no field name": compress(make_warc_record(X="a\r\nb")),
        "no WARC header": compress(make_warc_record(version="HTTP/1.1")),
        "more than 9999 bytes": compress(make_warc_record(bytes(10_000))),
        "checksum": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        "not a Zstandard frame": b"junk",
        "cut off": valid_frame[:-9],
    }
    (tmp_path / "a.warc.zst").write_bytes(
        b"".join(valid_frame + frame for frame in corrupt_frames.values())
    )
    records = collect_dicts(read_archives(spark, str(tmp_path), 9999, window), "offset")
    assert [row["payload"] for row in records] == [b"hello", None] * len(corrupt_frames)
    for expected_error, row in zip(corrupt_frames, records[1::2]):
        assert expected_error in row["error"]
