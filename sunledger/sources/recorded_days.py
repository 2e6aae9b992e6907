"""Replay stored API responses, indexed by location and date, to serve any date range for free."""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import lru_cache
from urllib.parse import parse_qs, unquote, urlsplit
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.newest import latest_per_key
from sunledger.operators.timeline import parse_response_hours
from sunledger.schema import HOUR_KEYS
from sunledger.sources.filesystem import StoragePath, get_task_filesystem
from sunledger.sources.service import HttpService
from sunledger.sources.workspace import materialized, write_table

DAYS_PER_BUCKET = 2000
READ_AHEAD = timedelta(1000)

_DAY_KEY = ["location", "date"]
_RECENCY_COLUMNS = ["fetched_at", "response_id"]
# Keep row groups small, because a lookup reads each matching one in full.
_LOOKUP_WRITE_OPTIONS = {
    "parquet.block.size": str(256 << 10),
    "parquet.enable.dictionary": "false",
}


def get_latest_days(responses: DataFrame) -> DataFrame:
    """Return the latest `hours`, as JSON strings, for each `location` and `date`.

    Each day comes from the latest successful response that has hours for it. Responses must
    already be deduplicated. Hour order is preserved; hours without a valid date are dropped.
    """
    hours = parse_response_hours(responses, ["location", *_RECENCY_COLUMNS]).dropna(
        subset=_DAY_KEY
    )
    hour_json = F.to_json(F.struct("time", *HOUR_KEYS)).alias("hour")
    sorted_hours = F.sort_array(F.collect_list(F.struct("pos", hour_json)))["hour"]
    return latest_per_key(
        hours.groupBy(*_DAY_KEY, *_RECENCY_COLUMNS).agg(sorted_hours.alias("hours")),
        _DAY_KEY,
        _RECENCY_COLUMNS,
    )


def record_days(responses: DataFrame, path: str) -> RecordedDays:
    """Write the `get_latest_days` result to a new folder and return a transport that replays it."""
    spark = responses.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with materialized(get_latest_days(responses)) as days:
        # A lookup reads every Parquet footer in its bucket, so scale bucket count, not size.
        num_buckets = max(shuffle_partitions, days.count() // DAYS_PER_BUCKET)
        bucketed_df = days.withColumn("bucket", F.crc32("location") % num_buckets)
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *_DAY_KEY
        )
        write_table(sorted_df, path, ["bucket"], _LOOKUP_WRITE_OPTIONS)
    return RecordedDays(StoragePath(spark, path).resolved(), num_buckets)


@dataclass(frozen=True)
class _CachedDateRange:
    """Sorted `dates` and their `hours` for one location, from `first` to `last` inclusive."""

    location: str
    first: date
    last: date
    dates: Sequence[date] = ()
    hours: Sequence[pa.ListScalar] = ()

    def covers(self, location: str, start_date: date, end_date: date) -> bool:
        return (
            location == self.location
            and self.first <= start_date
            and end_date <= self.last
        )

    def days(
        self, start_date: date, end_date: date
    ) -> Iterator[tuple[date, list[str]]]:
        for index in range(
            bisect_left(self.dates, start_date), bisect_right(self.dates, end_date)
        ):
            yield self.dates[index], self.hours[index].as_py()


@dataclass
class RecordedDays:
    """A transport that serves requests from stored `get_latest_days` rows, omitting missing days.

    Days are hash-partitioned by location into `buckets` sorted folders, so a lookup opens one
    folder and reads only the row groups that can match its location and dates. Requests for a
    location are consecutive, so each lookup prefetches and caches `READ_AHEAD` past its end date.
    """

    root: str
    buckets: int
    _kept: _CachedDateRange | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def as_service(self, connections: int) -> HttpService:
        # The access key is masked in every response, so use one that cannot occur in the data.
        return HttpService(uuid4().hex, connections, transport=self)

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        parsed_url = urlsplit(url)
        location, *date_range = map(unquote, parsed_url.path.split("/")[-3:])
        start_date, end_date = map(date.fromisoformat, date_range)
        requested_keys = _parse_requested_keys(parsed_url.query)

        def select_requested_keys(hours: list[str]) -> list[dict]:
            parsed_hours = json.loads(f"[{','.join(hours)}]")
            return [
                {key: value for key, value in hour.items() if key in requested_keys}
                for hour in parsed_hours
            ]

        cached = self._kept
        if not (cached and cached.covers(location, start_date, end_date)):
            read_ahead = min(READ_AHEAD, date.max - end_date)
            self._kept = cached = self._look_up(
                location, start_date, end_date + read_ahead
            )
        matching_days = cached.days(start_date, end_date)
        days = [
            {"datetime": str(day), "hours": select_requested_keys(hours)}
            for day, hours in matching_days
        ]
        return 200, json.dumps({"days": days})

    def _look_up(
        self, location: str, start_date: date, end_date: date
    ) -> _CachedDateRange:
        filesystem, root = get_task_filesystem(self.root)
        folder = f"{root}/bucket={zlib.crc32(location.encode()) % self.buckets}"
        if filesystem.get_file_info(folder).type == fs.FileType.NotFound:
            return _CachedDateRange(location, start_date, end_date)
        filters = [
            ("location", "=", location),
            ("date", ">=", start_date),
            ("date", "<=", end_date),
        ]
        days = pq.read_table(
            folder,
            filesystem=filesystem,
            filters=filters,
            partitioning=None,
            use_threads=False,
        ).sort_by("date")
        return _CachedDateRange(
            location, start_date, end_date, days["date"].to_pylist(), days["hours"]
        )


@lru_cache(maxsize=1)
def _parse_requested_keys(query: str) -> frozenset[str]:
    return frozenset(["time", *parse_qs(query)["elements"][0].split(",")])
