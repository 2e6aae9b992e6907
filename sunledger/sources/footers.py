"""Count non-null values in a Parquet table from footer statistics, without scanning any column."""

from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.functions.names import named
from sunledger.sources.arrow import create_small_dataframe
from sunledger.sources.filesystem import get_task_filesystem

_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_footer_counts(table_df: DataFrame, path: str) -> dict[str, int]:
    """Return non-null counts per column from the footers of `table_df`, the full table at `path`.

    Columns without reliable footer statistics are omitted and must be scanned. These are nested
    columns, columns without statistics, and columns at a different position in any file, since
    Spark looks up statistics by position and would silently count a different column.
    """
    spark = table_df.sparkSession
    names = table_df.columns
    files_df = create_small_dataframe(spark, zip(table_df.inputFiles()), "uri string")
    missing_stats_df = files_df.mapInArrow(
        partial(_find_columns_missing_stats, names=names), "name string"
    )
    missing_stats = {row.name for row in missing_stats_df.distinct().collect()}
    countable_columns = [name for name in names if name not in missing_stats]
    if not countable_columns:
        return {}
    return dict(
        zip(
            countable_columns,
            count_with_pushdown(
                spark, path, table_df.schema, countable_columns
            ).first(),
        )
    )


def count_with_pushdown(
    spark: SparkSession, path: str, schema: StructType, columns: Sequence[str]
) -> DataFrame:
    """Return one row of non-null counts, planned in a session copy with aggregate pushdown on."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **_AGGREGATE_PUSHDOWN_CONF}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return (
        session.read.schema(schema)
        .parquet(path)
        .agg(*(F.count(named(c)) for c in columns))
    )


def _find_columns_missing_stats(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    countable_columns = set(enumerate(names))
    for batch in batches:
        for uri in batch["uri"].to_pylist():
            countable_columns = (
                countable_columns
                and countable_columns & _get_columns_with_null_counts(uri)
            )
    missing_stats = [
        name
        for index, name in enumerate(names)
        if (index, name) not in countable_columns
    ]
    yield pa.record_batch({"name": pa.array(missing_stats, pa.string())})


def _get_columns_with_null_counts(uri: str) -> set[tuple[int, str]]:
    """Return `(index, name)` per column with null counts; empty if Arrow cannot read the file."""
    try:
        filesystem, path = get_task_filesystem(unquote(uri))
        footer = pq.read_metadata(path, filesystem=filesystem)
    except (OSError, pa.ArrowException):
        return set()
    row_groups = [footer.row_group(i) for i in range(footer.num_row_groups)]

    def has_null_counts(index: int) -> bool:
        statistics = (row_group.column(index).statistics for row_group in row_groups)
        return all(stats and stats.has_null_count for stats in statistics)

    indices = filter(has_null_counts, range(footer.num_columns))
    return {(index, footer.schema.column(index).path) for index in indices}
