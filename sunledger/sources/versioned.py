"""Versioned Parquet tables with incremental updates whose cost scales with the update size."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.functions.clock import truncate_to_period
from sunledger.operators.newest import latest_per_key
from sunledger.sources.versions import VersionLog

# Compaction threshold: this many same-level folders in a partition are merged into one folder
# at the next level. A row is therefore rewritten once per 16x growth of its partition.
FOLDERS_PER_LEVEL = 16


class VersionedTable:
    """A single-writer table partitioned by the day or month of a non-null column.

    Each update writes only its own rows to a new folder, then commits a manifest listing the
    table's folders. Commits are atomic: readers see either the old or the new version, even if
    the writer fails, and nothing is deleted. Files are sorted by day to allow data skipping.

    With `keys`, writes are upserts. Each key resolves to the row that ranks highest by the SQL
    expressions in `order`, with ties going to the latest write. All versions of a key must fall
    on the same day.

    Arguments after `path` apply only until the first write; then the stored settings are used.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dated_by: str = "ts",
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        grain: str = "month",
    ):
        self._spark = spark
        self._log = VersionLog(spark, path)
        layout = {
            "dated_by": dated_by,
            "keys": list(keys),
            "order": list(order),
            "grain": grain,
        }
        self._unwritten = {**layout, "batch": None, "writes": 0, "folders": {}}

    @property
    def exists(self) -> bool:
        return self._log.current is not None

    @property
    def periods(self) -> list[str]:
        """The start date of each stored partition, in ascending order."""
        return sorted(set(map(_parse_partition_value, self._state["folders"])))

    def periods_from(self, day: date) -> list[str]:
        """Return the stored partitions that cover `day` or later dates."""
        return [period for period in self.periods if period >= self._period_of(day)]

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the sorted distinct dates of the rows in `df`."""
        days = df.select(F.to_date(self._state["dated_by"])).distinct()
        return sorted(day for (day,) in days.collect())

    def in_stored_periods(self, days: Iterable[date]) -> list[date]:
        """Filter `days` to those that fall in an existing partition."""
        stored_periods = set(self.periods)
        return [day for day in days if self._period_of(day) in stored_periods]

    def has_applied(self, batch_id: int | None) -> bool:
        """Return whether `batch_id` or a later batch has been committed."""
        last_batch_id = self._state["batch"]
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def read(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the partitions in `periods`."""
        folders = self._folders(periods)
        return self._current(self._scan(folders), folders)

    def read_days(
        self, days: Sequence[date], matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows for `days`, optionally semi-joined with `matching`.

        Filtering happens before deduplication, so excluded rows are never sorted.
        """
        folders = self._folders(map(self._period_of, days))
        df = self._scan(folders)
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        df = df.filter(f"_day IN ({date_literals})") if days else df
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(*df.columns)
        return self._current(df, folders)

    def add(
        self, df: DataFrame, batch_id: int | None = None, gather_days: bool = True
    ) -> None:
        """Append the rows of `df`, or upsert them according to `order` if the table has `keys`.

        With `gather_days=False`, the tasks that deduplicate the rows also write them. This
        saves a shuffle but leaves one file per task and partition until compaction.
        """
        self.replace([], df, batch_id, gather_days)

    def replace(
        self,
        periods: Iterable[str],
        df: DataFrame,
        batch_id: int | None = None,
        gather_days: bool = True,
    ) -> None:
        """Atomically drop `periods` and add `df`. An already committed `batch_id` is skipped."""
        if self.has_applied(batch_id):
            return
        write_id = self._state["writes"] + 1
        metadata_columns = {
            "_day": F.to_date(self._state["dated_by"]),
            "_write": F.lit(write_id).cast("long"),
        }
        state_updates = {"schema": df.schema.jsonValue(), "writes": write_id}
        state_updates |= {} if batch_id is None else {"batch": batch_id}
        self._write(
            df.withColumns(metadata_columns),
            0,
            self._folders(periods),
            state_updates,
            gather_days,
        )
        self._compact()

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the current version, for a retention policy to delete."""
        data_dir = self._log.root / "data"
        all_folders = (
            f"data/{write_dir}/{name}"
            for write_dir in data_dir.names()
            for name in (data_dir / write_dir).names()
        )
        return [
            f"{self._log.root}/{f}"
            for f in all_folders
            if f not in self._state["folders"]
        ]

    def _compact(self) -> None:
        for level in range(max(self._state["folders"].values(), default=0) + 1):
            level_folders = [
                folder
                for folder, folder_level in self._state["folders"].items()
                if folder_level == level
            ]
            folder_counts = Counter(map(_parse_partition_value, level_folders))
            if to_compact := [
                f
                for f in level_folders
                if folder_counts[_parse_partition_value(f)] >= FOLDERS_PER_LEVEL
            ]:
                self._write(
                    self._scan(to_compact), level + 1, to_compact, {}, gather_days=True
                )

    def _write(
        self,
        df: DataFrame,
        level: int,
        dropped_folders: Sequence[str],
        state_updates: dict,
        gather_days: bool,
    ) -> None:
        output_folder = self._log.unused_folder()
        period = truncate_to_period("_day", self._state["grain"])
        if gather_days:
            # Rebalance by day so each file covers few days. Spark splits oversized days.
            deduplicated_df = (
                self._winners(df).withColumn("period", period).hint("rebalance", "_day")
            )
        else:
            # Each key belongs to one day, so the deduplication sort can also order the files.
            deduplicated_df = self._winners(
                df.withColumn("period", period), within=["period", "_day"]
            )
        sorted_df = deduplicated_df.sortWithinPartitions("period", "_day")
        sorted_df.write.partitionBy("period").parquet(
            f"{self._log.root}/{output_folder}"
        )

        retained_folders = {
            f: folder_level
            for f, folder_level in self._state["folders"].items()
            if f not in dropped_folders
        }
        added_folders = {
            f"{output_folder}/{name}": level
            for name in (self._log.root / output_folder).names()
        }
        self._log.publish(
            {
                **self._state,
                **state_updates,
                "folders": retained_folders | added_folders,
            }
        )

    def _folders(self, periods: Iterable[str] | None) -> list[str]:
        selected_periods = set(self.periods if periods is None else periods)
        return [
            folder
            for folder in self._state["folders"]
            if _parse_partition_value(folder) in selected_periods
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self._log.root}")
        table_schema = StructType.fromJson(self._state["schema"])
        schema = table_schema.add("_day", "date").add("_write", "long")
        return self._spark.read.schema(schema).parquet(
            *(f"{self._log.root}/{f}" for f in folders)
        )

    def _winners(self, df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        keys = self._state["keys"]
        order = [*map(F.expr, self._state["order"]), "_write"]
        return latest_per_key(df, [*within, *keys], order) if keys else df

    def _current(self, df: DataFrame, folders: Sequence[str]) -> DataFrame:
        # Keys are unique within a folder, so deduplicate only if a partition has multiple folders.
        needs_deduplication = len(set(map(_parse_partition_value, folders))) < len(
            folders
        )
        return (self._winners(df) if needs_deduplication else df).drop("_day", "_write")

    def _period_of(self, day: date) -> str:
        return (
            day.replace(day=1) if self._state["grain"] == "month" else day
        ).isoformat()

    @property
    def _state(self) -> dict:
        return self._log.current or self._unwritten


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
