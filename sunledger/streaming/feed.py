"""Read a table as a file stream and write its micro-batches to a sink."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from sunledger import settings
from sunledger.operators.sketches import quantile_bucket
from sunledger.sources.filesystem import StoragePath
from sunledger.sources.tables import Tables
from sunledger.sources.versions import write_once

Sink = Callable[[DataFrame, int], None]

NUM_INPUT_CHUNKS = 3

# The ID column that orders each table's rows by arrival.
ARRIVAL_ORDER = {
    "forecast_requests": "request_id",
    "forecast_responses": "response_id",
    "forecast_hours": "snapshot_id",
    "history_hours": "row_id",
    "power_readings": "reading_id",
}


@dataclass(frozen=True)
class StreamFeed:
    """The source and checkpoint of one streaming job, which owns the directory `home`.

    Available data is processed in micro-batches sized by `settings.get_batch_bytes`. If
    `every` is set, e.g. to "5 minutes", the job keeps running with that trigger interval.
    """

    tables: Tables
    home: str
    every: str | None = None

    def stream(self, name: str, *columns: str) -> DataFrame:
        """Read a table as a file stream with its declared schema, optionally selecting `columns`.

        File streams advance file by file, so a single-file table is first split into chunks.
        Such a table cannot grow: the job fails if the file has changed since it was split.
        """
        spark, df = self.tables.spark, self.tables[name]
        columns = columns or df.columns
        source_path = StoragePath(spark, self.tables.path(name))
        # By default, Spark skips files modified more than a week before the newest file.
        reader = spark.readStream.schema(df.schema).option("maxFileAge", "36500d")
        if source_path.is_folder():
            reader = reader.option(
                "maxBytesPerTrigger", settings.get_batch_bytes(spark)
            )
            return reader.parquet(str(source_path)).select(*columns)
        write_chunks = partial(self._write_pieces, df, ARRIVAL_ORDER[name], columns)
        fingerprint = f"a file of {source_path.size()} bytes, modified at {source_path.modified()} ms"
        chunks_path = write_once(
            spark, f"{self.home}/landing/{name}", write_chunks, fingerprint
        )
        return (
            reader.option("maxFilesPerTrigger", 1).parquet(chunks_path).select(*columns)
        )

    def run(self, stream: DataFrame, sink: Sink) -> None:
        """Pass each micro-batch to the sink, resuming after the last committed batch."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_path = StoragePath(self.tables.spark, f"{self.home}/progress")
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", str(checkpoint_path)
        )
        writer.foreachBatch(sink).trigger(**trigger).start().awaitTermination()
        if not (checkpoint_path / "commits").names():
            # No data has arrived yet. Send an empty batch so the sink still creates its tables.
            sink(self.tables.spark.createDataFrame([], stream.schema), -1)

    def _write_pieces(
        self, df: DataFrame, order_column: str, columns: Sequence[str], path: str
    ) -> None:
        chunk_id = quantile_bucket(df, order_column, NUM_INPUT_CHUNKS).alias("piece")
        df.select(*columns, chunk_id).write.partitionBy("piece").parquet(path)
        # File streams process files in order of modification time.
        chunks_path = StoragePath(self.tables.spark, path)
        for partition_dir in chunks_path.names():
            mtime_seconds = 1 + int(partition_dir.removeprefix("piece="))
            for file_name in (chunks_path / partition_dir).names():
                (chunks_path / partition_dir / file_name).set_modified(
                    1000 * mtime_seconds
                )
