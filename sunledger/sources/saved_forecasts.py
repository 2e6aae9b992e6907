"""Read and write snapshots of JSON forecasts. Each save atomically replaces the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.sources.folders import read_files, write_files
from sunledger.sources.parts import (
    FILE_METADATA_COLUMNS,
    FILE_METADATA_SCHEMA,
    files_to_parts,
)
from sunledger.sources.record_syntax import RecordSyntax
from sunledger.sources.versions import VersionLog

SAVED_FORECASTS_DIR = "saved_forecasts"

# JSON escapes newlines inside strings, so a blank line can only occur between two arrays.
_BUNDLE_SEPARATOR = "\n\n"
_METADATA_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_forecast_json(files: DataFrame, folder: str, bundled: bool = True) -> None:
    """Commit `files` as the current forecast snapshot. `read_folder` ignores earlier snapshots.

    A bundle packs many JSON arrays into one file, each preceded by a one-line JSON metadata
    header with its location. This avoids writing millions of small files for a large fleet.
    """
    log = VersionLog(files.sparkSession, folder)
    snapshot_folder = log.unused_folder()
    if bundled:
        _write_bundles(files, f"{folder}/{snapshot_folder}")
    else:
        write_files(files, f"{folder}/{snapshot_folder}", ".json")
    log.publish({"folder": snapshot_folder, "bundled": bundled})


def read_folder(
    spark: SparkSession, folder: str, syntax: RecordSyntax, location: str | None = None
) -> DataFrame:
    """Read the files in a folder, in the same format as `read_files`.

    If the folder or its `SAVED_FORECASTS_DIR` subfolder contains saved forecasts, return the
    files of the latest committed snapshot, with the locations they were saved with.
    """
    for candidate_root in (folder, f"{folder}/{SAVED_FORECASTS_DIR}"):
        if manifest := VersionLog(spark, candidate_root).current:
            folder = f"{candidate_root}/{manifest['folder']}"
            if manifest["bundled"]:
                return files_to_parts(_read_bundles(spark, folder))
            break
    return read_files(spark, folder, syntax, location)


def _write_bundles(files: DataFrame, folder: str) -> None:
    metadata = F.to_json(F.struct(*FILE_METADATA_COLUMNS), _METADATA_JSON_OPTIONS)
    files.select(F.concat_ws("\n", metadata, "content")).write.text(
        folder, lineSep=_BUNDLE_SEPARATOR
    )


def _read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    metadata = F.from_json(
        F.substring_index("value", "\n", 1),
        FILE_METADATA_SCHEMA,
        _METADATA_JSON_OPTIONS,
    )
    content = F.substr("value", F.instr("value", "\n") + 1)
    return (
        spark.read.text(folder, lineSep=_BUNDLE_SEPARATOR)
        .select(metadata.alias("label"), content.alias("content"))
        .select("label.*", "content")
    )
