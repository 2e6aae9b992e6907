"""Read the input tables in a data folder."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.schema import TABLE_SCHEMAS
from sunledger.sources.filesystem import StoragePath
from sunledger.sources.folders import extract_archived_files
from sunledger.sources.record_syntax import CSV_LINES, JSON_ARRAY, RecordSyntax
from sunledger.sources.saved_forecasts import read_folder
from sunledger.sources.workspace import materialize

# Spark's default minimum split size for a file scan.
SPLIT_BYTES = 4 * 1024**2

_SUFFIXES = {"history_files": ".csv", "forecast_files": ".json"}
_SYNTAXES = {"history_files": CSV_LINES, "forecast_files": JSON_ARRAY}


@dataclass(frozen=True)
class Tables:
    """A folder with one `<name>.parquet` file or directory per table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the merged schema of its files instead of the declared schema."""
        return self.spark.read.parquet(self.path(name), mergeSchema=True)

    def documents(self, name: str, unique_by: str | None = None) -> DataFrame:
        """Read a table of file contents or response bodies, partitioned to parse on all cores.

        Spark splits a scan by compressed size, which underestimates the cost of parsing text.
        If `unique_by` is given, rows are deduplicated on that column.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        too_few_splits = self._size(name) < num_cores * SPLIT_BYTES
        df = self._without_copies(name, unique_by) if unique_by else self[name]
        return df.repartition(num_cores) if too_few_splits else df

    def files(self, name: str, folder: str | None) -> DataFrame:
        """Read the files in `folder` if given, otherwise the files archived in the table."""
        return (
            read_folder(self.spark, folder, _SYNTAXES[name])
            if folder
            else self.documents(name)
        )

    def opened_files(
        self,
        name: str,
        folder: str | None,
        output: str,
        location: str | None = None,
        syntax: RecordSyntax | None = None,
    ) -> DataFrame:
        """Like `files`, but extract archived files to `<output>/unpacked` before reading them."""
        syntax = syntax or _SYNTAXES[name]
        if folder:
            return read_folder(self.spark, folder, syntax, location)
        return extract_archived_files(
            self[name], f"{output}/unpacked", _SUFFIXES[name], syntax
        )

    def require(self, name: str, columns: Iterable[str]) -> None:
        """Raise if the stored table lacks any of `columns`, which would otherwise read as null."""
        stored_columns = self.as_stored(name).columns
        if missing := [column for column in columns if column not in stored_columns]:
            raise ValueError(f"{name} lacks {', '.join(missing)}")

    def _without_copies(self, name: str, key: str) -> DataFrame:
        """Keep the first row for each `key`, scanning only that column to find duplicates.

        Duplicates are anti-joined on file path and row index, a join key that cannot be skewed.
        As long as their positions are small enough to broadcast, no documents are shuffled.
        """
        df = self[name]
        indexed_df = df.withColumn(
            "place", F.struct("_metadata.file_path", "_metadata.row_index")
        )
        first_positions = indexed_df.groupBy(key).agg(F.min("place").alias("place"))
        duplicate_positions = materialize(
            indexed_df.select("place").join(first_positions, "place", "left_anti")
        )
        return indexed_df.join(duplicate_positions, "place", "left_anti").select(
            *df.columns
        )

    def _size(self, name: str) -> int:
        return StoragePath(self.spark, self.path(name)).size()
