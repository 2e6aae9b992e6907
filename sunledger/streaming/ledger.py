"""Deduplication for exactly-once processing of duplicate rows and replayed batches."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from sunledger.sources.versioned import VersionedTable
from sunledger.sources.workspace import materialized


def filter_new_rows(
    ledger: VersionedTable, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key that is not yet in the ledger.

    Duplicates share a date, so the ledger is read only for the dates present in `rows`.
    """
    deduplicated_df = rows.dropDuplicates(list(keys))
    if not ledger.exists:
        return deduplicated_df
    return deduplicated_df.join(
        ledger.read_days(ledger.days_of(rows)), list(keys), "left_anti"
    )


@contextmanager
def deduplicate_batch(
    ledger: VersionedTable, rows: DataFrame, keys: Sequence[str], batch: int
) -> Iterator[DataFrame]:
    """Yield the result of `filter_new_rows` and record it in the ledger if the block succeeds.

    Retrying a partially failed batch yields the same rows. Tables that have already
    committed the batch recognize its ID and skip the write.
    """
    with materialized(filter_new_rows(ledger, rows, keys)) as new_rows_df:
        yield new_rows_df
        ledger.add(new_rows_df, batch)
