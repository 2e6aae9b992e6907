"""Read and write folders of plain or compressed text files of any size, on any Spark storage.

Spark's file sources skip empty files and names that start with `_` or `.`. This module reads
every file: hidden paths are aliased in a reader-scoped ViewFs mount table, and files that yield
no bytes are added from the folder listing.
"""

import re
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger import settings
from sunledger.functions.clock import from_epoch_millis
from sunledger.functions.urls import decode_path_segment
from sunledger.sources.arrow import arrow_schema, create_small_dataframe
from sunledger.sources.blocks import (
    to_record_batches,
    merge_segments_into_blocks,
    read_segments,
)
from sunledger.sources.filesystem import FileEntry, StoragePath, get_task_filesystem
from sunledger.sources.parts import (
    FILE_METADATA_COLUMNS,
    FILE_METADATA_SCHEMA,
    files_to_parts,
    blocks_to_parts,
)
from sunledger.sources.record_syntax import BLOCK_SCAN_TYPE, RecordSyntax
from sunledger.sources.workspace import (
    LARGE_ROW_WRITE_OPTIONS,
    new_scratch_path,
    write_table,
)

UNKNOWN_LOCATION = "unknown"
FILES_PER_SHARD = 1000

_MANIFEST = "manifest.parquet"
_MANIFEST_SCHEMA = f"{FILE_METADATA_SCHEMA}, path string"
_BLOCK_SCHEMA = (
    "uri string, modified bigint, file_size bigint, place struct<range_start: long, number: long>,"
    f" whole boolean, content binary, readings array<{BLOCK_SCAN_TYPE}>"
)
# Matches any path component that Spark might treat as hidden.
_HIDDEN_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_(/|$)"
# File extensions that Spark decompresses automatically.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
# Hadoop's checksummed local file system rejects edited files and file names containing a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(//[^/]*)?"

Batches = Iterator[pa.RecordBatch]


def extract_archived_files(
    archived_df: DataFrame, folder: str, suffix: str, syntax: RecordSyntax
) -> DataFrame:
    """Write archived files to `folder` for manual inspection, then read them back."""
    write_files(archived_df, folder, suffix)
    return read_files(archived_df.sparkSession, folder, syntax)


def write_files(files_df: DataFrame, folder: str, suffix: Column | str) -> None:
    """Write each row's content as `<shard>/<file_id><suffix>`, with a manifest of file metadata.

    Each task attempt writes to new shards, and only those of the committed attempt are listed in
    the manifest. Locations are kept out of the paths, so any string is safe on any storage.
    A suffix that ends in `.gz` or `.bz2` produces a compressed file.
    """
    folder_path = StoragePath(files_df.sparkSession, folder)
    (folder_path / "files").create_folder()
    content = F.col("content").cast("binary")
    manifest_df = files_df.select(
        *FILE_METADATA_COLUMNS, content, F.lit(suffix).alias("suffix")
    ).mapInArrow(partial(_write_shards, root=folder_path.resolved()), _MANIFEST_SCHEMA)
    manifest_df.write.parquet(f"{folder}/{_MANIFEST}")


def read_files(
    spark: SparkSession, folder: str, syntax: RecordSyntax, location: str | None = None
) -> DataFrame:
    """Read every file under a folder as UTF-8 parts, including empty and hidden files.

    For a folder created by `write_files`, file metadata comes from the manifest. Otherwise,
    a file's location is `location` if given, else the percent-decoded name of the first
    subfolder in its path; `saved_at` is its modification time (UTC); and `file_id` is a
    hash of its relative path. `folder` may also be a single file.
    """
    folder_path = StoragePath(spark, folder)
    root = folder_path.qualified()
    if folder_path.is_folder() and (folder_path / _MANIFEST).exists():
        listing_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder}/{_MANIFEST}"
        )
        blocks_df = _read_blocks(spark, root, ["files"], syntax).join(
            listing_df, "path"
        )
    else:
        if folder_path.is_folder():
            entries = list(folder_path.walk())
            subpaths = [
                "",
                *(entry.path for entry in entries if _is_hidden(entry.name)),
            ]
        else:
            root, _, name = root.rpartition("/")
            entries, subpaths = [FileEntry(name, False, folder_path.modified())], [name]
        files = [
            (entry.path, entry.modified) for entry in entries if not entry.is_folder
        ]
        listing_df = _add_file_metadata(
            create_small_dataframe(spark, files, "path string, modified bigint"),
            location,
        )
        blocks_df = _add_file_metadata(
            _read_blocks(spark, root, subpaths, syntax), location
        )

    staged_df = write_table(
        blocks_df.drop("path", "modified"),
        new_scratch_path(spark),
        options=LARGE_ROW_WRITE_OPTIONS,
    )
    empty_files_df = listing_df.join(staged_df, "file_id", "left_anti").select(
        *FILE_METADATA_COLUMNS
    )
    return blocks_to_parts(staged_df, syntax).unionByName(
        files_to_parts(empty_files_df.withColumn("content", F.lit("")))
    )


def _is_hidden(path: str) -> bool:
    return bool(re.search(_HIDDEN_PATH_PATTERN, path))


def _add_file_metadata(files_df: DataFrame, location: str | None) -> DataFrame:
    path = F.col("path")
    subfolder = F.when(
        path.contains("/"), decode_path_segment(F.substring_index(path, "/", 1))
    )
    return files_df.withColumns(
        {
            "file_id": F.xxhash64(path),
            "location": F.coalesce(F.lit(location), subfolder, F.lit(UNKNOWN_LOCATION)),
            "saved_at": from_epoch_millis(F.col("modified")),
            "file_name": F.substring_index(path, "/", -1),
        }
    )


def _read_blocks(
    spark: SparkSession, root: str, subpaths: list[str], syntax: RecordSyntax
) -> DataFrame:
    """Read and scan the blocks of all files under `subpaths`, with `path` relative to `root`.

    A hidden subpath is mounted under a hex-encoded alias that preserves any compression suffix.
    """
    mount_table = uuid4().hex
    paths = []
    reader = spark.read.options(**_NO_CHECKSUM_OPTIONS)
    for subpath in subpaths:
        target = f"{root}/{subpath}"
        if _is_hidden(subpath):
            suffix_match = re.search(_COMPRESSED_SUFFIX_PATTERN, subpath)
            alias = (
                f"/{subpath.encode().hex()}{suffix_match[0] if suffix_match else ''}"
            )
            link_key = f"fs.viewfs.mounttable.{mount_table}.link.{alias}"
            reader = reader.option(link_key, StoragePath(spark, target).uri())
            target = f"viewfs://{mount_table}{alias}"
        paths.append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", target))

    scan_fn = partial(
        _scan_blocks,
        syntax=syntax,
        block_bytes=settings.get_part_bytes(spark),
        schema=arrow_schema(_BLOCK_SCHEMA),
    )
    blocks_df = read_segments(reader, paths, syntax.separator).mapInArrow(
        scan_fn, _BLOCK_SCHEMA
    )

    is_mounted = F.col("uri").startswith(f"viewfs://{mount_table}/")
    uri_path = F.regexp_replace(
        decode_path_segment(F.col("uri")), _SCHEME_AND_HOST_PATTERN, ""
    )
    hidden_subpath = F.unhex(F.regexp_extract(uri_path, r"^/(\w+)", 1)).cast("string")
    relative_path = F.when(
        is_mounted, F.regexp_replace(uri_path, "^/[^/]+", "")
    ).otherwise(
        F.substr(
            uri_path,
            F.lit(len(re.sub(_SCHEME_AND_HOST_PATTERN, "", root).rstrip("/")) + 2),
        )
    )
    return (
        # Spark does list a few hidden names. Keep only their mounted copies to avoid duplicates.
        blocks_df.filter(~relative_path.rlike(_HIDDEN_PATH_PATTERN))
        .withColumn(
            "path",
            F.concat(F.when(is_mounted, hidden_subpath).otherwise(""), relative_path),
        )
        .withColumn(
            "file_size",
            F.when(
                ~F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN), F.col("file_size")
            ),
        )
        .withColumn("size", F.length("content"))
        .drop("uri")
    )


def _scan_blocks(
    batches: Batches, syntax: RecordSyntax, block_bytes: int, schema: pa.Schema
) -> Batches:
    def add_scan_results(block: dict) -> dict:
        quote_states = () if block["whole"] else (False, True)
        return {
            **block,
            "readings": [
                syntax.survey(block["content"], s)._asdict() for s in quote_states
            ],
        }

    blocks = merge_segments_into_blocks(batches, syntax.separator, block_bytes)
    return to_record_batches(map(add_scan_results, blocks), schema, block_bytes)


def _write_shards(batches: Batches, root: str) -> Batches:
    filesystem, base_path = get_task_filesystem(root)
    for batch in batches:
        for start in range(0, len(batch), FILES_PER_SHARD):
            files = batch.slice(start, FILES_PER_SHARD)
            shard_id = uuid4().hex
            shard_dir = f"files/{shard_id[:3]}/{shard_id[3:]}"
            filesystem.create_dir(f"{base_path}/{shard_dir}")
            ids_and_suffixes = zip(
                files["file_id"].to_pylist(), files["suffix"].to_pylist()
            )
            paths = [
                f"{shard_dir}/{file_id}{suffix}" for file_id, suffix in ids_and_suffixes
            ]
            for path, content in zip(paths, files["content"]):
                with filesystem.open_output_stream(f"{base_path}/{path}") as file:
                    file.write(content.as_py() or b"")
            yield files.select(FILE_METADATA_COLUMNS).append_column(
                "path", pa.array(paths)
            )
