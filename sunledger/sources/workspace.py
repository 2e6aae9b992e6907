"""Write job outputs and intermediate results to shared storage that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.clock import truncate_to_month
from sunledger.sources.filesystem import StoragePath, TemporaryFolder

# Computes a DataFrame once and returns a DataFrame backed by the stored result.
Materializer = Callable[[DataFrame], DataFrame]

# Parquet options that keep pages and row groups small for multi-megabyte rows.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}

_scratch_folders: dict[tuple[str, str], TemporaryFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Return this application's temporary subfolder of the shared folder."""
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _scratch_folders:
        _scratch_folders[cache_key] = TemporaryFolder(
            StoragePath(spark, shared_folder), "sunledger"
        )
    return _scratch_folders[cache_key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a scratch path that lasts until the application exits."""
    return output or new_scratch_path(spark)


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if `path` already exists."""
    frame.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored_df.select(*frame.columns) if partition_by else stored_df


def add_month_partition(frame: DataFrame, timestamp_col: str) -> DataFrame:
    """Add a `month` partition column and a `date` column, both derived from `timestamp_col`.

    Rows are sorted by time, so a filter on `date` skips most of a month's Parquet pages. They
    are first rebalanced by month, or every task would write a file to every partition. Spark
    splits any month that is too large for one task.
    """
    dated_df = frame.withColumns(
        {"date": F.to_date(timestamp_col), "month": truncate_to_month(timestamp_col)}
    )
    return dated_df.hint("rebalance", "month").sortWithinPartitions(
        "month", timestamp_col
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and return a DataFrame backed by the stored result.

    This truncates lineage in a way that survives executor loss. It also gives the
    planner accurate size statistics, so a join broadcasts the result only if it is
    small and otherwise uses a shuffle join whose skewed partitions Spark can split.
    """
    return write_table(frame, new_scratch_path(frame.sparkSession))


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit so long-running jobs do not accumulate files."""
    with TemporaryFolder(get_scratch_folder(frame.sparkSession), "batch") as folder:
        yield write_table(frame, f"{folder}/rows")


@contextmanager
def scoped_materializer() -> Iterator[Materializer]:
    """Yield a `Materializer` whose results are all deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda frame: stack.enter_context(materialized(frame))
