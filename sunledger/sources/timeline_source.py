"""A Spark data source for the weather service that uses filter pushdown to limit API calls."""

import json
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import groupby, islice, product
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql import functions as F

from sunledger.operators import timeline
from sunledger.operators.requests import SERVICE_URL
from sunledger.schema import HOUR_KEYS
from sunledger.sources.arrow import arrow_schema, create_small_dataframe
from sunledger.sources.filesystem import StoragePath, get_task_filesystem
from sunledger.sources.service import HttpService
from sunledger.sources.workspace import new_scratch_path, write_table

DAYS_PER_CALL = 15

_DAYS_SCHEMA = "location string, date date, status int, error string, body string"
_DAYS_PER_BATCH = 2000
_EMPTY_DAYS_BODY = json.dumps({"days": []})
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.EqualNullSafe: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed: value in allowed,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


@dataclass(frozen=True)
class ServiceTable:
    """A lazily evaluated table of weather service data for the given locations and dates.

    Filters on `location` and `date` are pushed down, so only matching days are billed, and only
    the listed `elements` are requested. Spark applies all other filters after the scan.
    Every action or task retry calls the API again: materialize results that are reused, and use
    `fetch_timelines` for large runs that must be resumable.

    `locations` is a sequence of names or a DataFrame with a `location` column, which is never
    collected to the driver. Null and duplicate locations are dropped.
    """

    service: HttpService
    locations: Sequence[str] | DataFrame
    first_day: date
    last_day: date
    elements: Sequence[str] = HOUR_KEYS
    service_url: str = SERVICE_URL
    days_per_call: int = DAYS_PER_CALL

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per `location` and `date`.

        Each row has its request's `status` and `error`, and the `body` for that day alone.
        As a side effect, this enables Python data source filter pushdown for the session.
        """
        source_name = f"weather_{uuid4().hex}"
        reader_overrides = {
            "locations": self._location_files(spark),
            "schema": arrow_schema(_DAYS_SCHEMA),
        }
        reader_factory = partial(_DayReader, **vars(self) | reader_overrides)

        # Capture the access key in a closure. As a reader option it would leak into query plans.
        class WeatherDataSource(datasource.DataSource):
            @classmethod
            def name(cls) -> str:
                return source_name

            def schema(self) -> str:
                return _DAYS_SCHEMA

            def reader(self, schema) -> datasource.DataSourceReader:
                return reader_factory()

        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.dataSource.register(WeatherDataSource)
        # Without any filter, Spark would reuse the requests it planned for the previous query.
        return spark.read.format(source_name).load().filter(F.isnotnull("location"))

    def hours(self, spark: SparkSession, strict: bool = True) -> DataFrame:
        """Parse `days` into typed hourly rows.

        A failed request fails the query if `strict`, and otherwise produces no rows.
        """
        return self.hours_of(self.days(spark), strict)

    def hours_of(self, days: DataFrame, strict: bool = True) -> DataFrame:
        """Like `hours`, but for previously fetched `days`. `pos` restarts at 0 for each day."""
        renamed_df = days.withColumnRenamed("date", "asked")
        hour_schema = timeline.build_hour_schema(self.elements)
        hours = timeline.parse_response_hours(
            renamed_df, ["location", "asked"], hour_schema, strict
        )
        return hours.drop("date").withColumnRenamed("asked", "date")

    def _location_files(self, spark: SparkSession) -> list[str]:
        """Write the distinct locations to at most one file per connection and return the paths."""
        locations = self.locations
        path = new_scratch_path(spark)
        if not isinstance(locations, DataFrame):
            locations = create_small_dataframe(spark, zip(locations), "location string")
        distinct_locations = locations.select("location").dropna().distinct()
        write_table(distinct_locations.repartition(self.service.connections), path)
        folder = StoragePath(spark, path)
        return [f"{folder.resolved()}/{name}" for name in folder.names()]


@dataclass
class _DayReader(datasource.DataSourceReader):
    """The `ServiceTable` reader that is serialized to tasks. `locations` holds file paths."""

    service: HttpService
    locations: list[str]
    first_day: date
    last_day: date
    elements: Sequence[str]
    service_url: str
    days_per_call: int
    schema: pa.Schema
    _tests: dict[str, list[Callable]] = field(
        default_factory=lambda: {"location": [], "date": []}
    )

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        unsupported_filters = []
        for condition in filters:
            if translated := _filter_to_predicate(condition):
                column, predicate = translated
                self._tests[column].append(predicate)
            else:
                unsupported_filters.append(condition)
        return unsupported_filters

    def partitions(self) -> list[datasource.InputPartition]:
        """Plan up to one partition per connection.

        With fewer files than connections, partitions can share a file's requests round-robin.
        """
        partitions_per_file = max(1, self.service.connections // len(self.locations))
        request_slices = [
            slice(offset, None, partitions_per_file)
            for offset in range(partitions_per_file)
        ]
        return list(
            map(datasource.InputPartition, product(self.locations, request_slices))
        )

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield daily rows as Arrow batches to avoid per-value conversion in Spark."""
        days = self._days(*partition.value)
        while batch := list(islice(days, _DAYS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch)), schema=self.schema)

    def _days(self, file_path: str, request_slice: slice) -> Iterator[tuple]:
        date_ranges = self._periods()
        requests = (
            (location, days)
            for location in self._locations_in(file_path)
            for days in date_ranges
        )
        for location, days in islice(
            requests, request_slice.start, None, request_slice.step
        ):
            response = self.service.answer(self._call(location, days))
            for day, body in zip(days, _split_body_by_day(response.get("body"), days)):
                yield location, day, response.get("status"), response.get("error"), body

    def _wanted(self, column: str, values: Iterable) -> Iterator:
        return (
            value
            for value in values
            if all(predicate(value) for predicate in self._tests[column])
        )

    def _locations_in(self, file_path: str) -> Iterator[str]:
        filesystem, path = get_task_filesystem(file_path)
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            for batch in parquet_file.iter_batches():
                yield from self._wanted("location", batch["location"].to_pylist())

    def _periods(self) -> list[list[date]]:
        """Group the filtered dates into contiguous ranges of at most `days_per_call` days."""
        max_days, date_ranges = self.days_per_call, []
        ordinals = range(self.first_day.toordinal(), self.last_day.toordinal() + 1)
        indexed_dates = enumerate(self._wanted("date", map(date.fromordinal, ordinals)))
        for _, group in groupby(
            indexed_dates, lambda entry: entry[1].toordinal() - entry[0]
        ):
            days = [day for _, day in group]
            date_ranges += [
                days[start : start + max_days]
                for start in range(0, len(days), max_days)
            ]
        return date_ranges

    def _call(self, location: str, days: list[date]) -> dict:
        base_url = self.service_url.rstrip("/")
        return {
            "url": f"{base_url}/{quote(location, safe=',')}/{days[0]}/{days[-1]}",
            "include": "hours",
            "elements": ",".join(dict.fromkeys(["datetime", *self.elements])),
        }


def _filter_to_predicate(
    condition: datasource.Filter,
) -> tuple[str, Callable[[object], bool]] | None:
    """Translate a Spark filter to `(column, predicate)`, or return None if it is unsupported.

    Only filters on `location` and `date` are supported. Neither column is ever null.
    """
    if isinstance(condition, datasource.Not):
        inner = _filter_to_predicate(condition.child)
        return inner and (inner[0], lambda value: not inner[1](value))
    column = condition.attribute[0]
    if column not in ("location", "date"):
        return None
    if isinstance(condition, datasource.IsNotNull):
        return column, lambda value: True
    compare = _COMPARISONS.get(type(condition))
    operand = getattr(condition, "value", None)
    if (
        not compare
        or operand is None
        or (isinstance(condition, datasource.In) and None in operand)
    ):
        return None
    return column, lambda value: compare(value, operand)


def _split_body_by_day(body: str | None, days: list[date]) -> list[str | None]:
    """Split a response body into one body per day.

    A missing or malformed body is repeated for every day, to be validated downstream.
    """
    try:
        records_by_date = {day["datetime"]: [day] for day in json.loads(body)["days"]}
    except (KeyError, TypeError, ValueError):
        return [body] * len(days)
    day_records = map(records_by_date.get, map(date.isoformat, days))
    return [
        json.dumps({"days": day}) if day else _EMPTY_DAYS_BODY for day in day_records
    ]
