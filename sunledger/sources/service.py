"""Weather service clients that turn a table of requests into a table of responses.

Requests use the output schema of `build_requests`; responses use the `forecast_responses` schema.
"""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from itertools import count, islice
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.urls import MASK, mask_api_keys, mask_api_keys_in_body
from sunledger.operators.newest import latest_per_key
from sunledger.schema import TABLE_SCHEMAS
from sunledger.sources.arrow import arrow_schema
from sunledger.sources.filesystem import StoragePath, get_task_filesystem

# Takes requests and a Parquet table path, and appends the responses with access keys redacted.
Service = Callable[[DataFrame, str], None]
Transport = Callable[[str, float], tuple[int, str]]

TIMEOUT_SECONDS = 30
CALLS_PER_CHUNK = 20


def fetch_timelines(requests: DataFrame, service: Service, path: str) -> DataFrame:
    """Send each request once, persist the redacted raw responses, and return the stored table.

    API calls are billed, so downstream steps read from storage and never trigger the service.
    Requests that already have a response in `path` are skipped.
    """
    reader = requests.sparkSession.read.schema(TABLE_SCHEMAS["forecast_responses"])
    if StoragePath(requests.sparkSession, path).exists():
        requests = requests.join(
            reader.parquet(path).select("request_id"), "request_id", "left_anti"
        )
    service(requests, path)
    return reader.parquet(path)


def redact_access_keys(responses: DataFrame) -> DataFrame:
    """Mask access keys in the `error` and `body` columns."""
    return responses.withColumns(
        {"error": mask_api_keys("error"), "body": mask_api_keys_in_body(F.col("body"))}
    )


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request without retries and return its status and body, even for HTTP errors."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest recorded response for each request, skipping requests that have none."""

    responses: DataFrame

    def __call__(self, requests: DataFrame, path: str) -> None:
        latest_df = latest_per_key(
            self.responses.drop("location"), ["request_id"], ["response_id"]
        )
        matched_df = requests.select("request_id", "location").join(
            latest_df, "request_id"
        )
        redact_access_keys(matched_df.select(*self.responses.columns)).write.parquet(
            path, "append"
        )


@dataclass(frozen=True)
class HttpService:
    """Calls the live API from the executors, with at most `connections` concurrent requests.

    A failed request produces a row with an `error`. Each connection commits its responses every
    `chunk_calls` requests, so an interruption or executor failure loses at most that many per
    connection. Keep speculative execution off, or concurrent attempts send duplicate requests.
    """

    access_key: str = field(repr=False)
    connections: int = 8
    timeout: float = TIMEOUT_SECONDS
    transport: Transport = http_get
    chunk_calls: int = CALLS_PER_CHUNK

    def __post_init__(self):
        if not self.access_key:
            raise ValueError("The weather service needs an access key")

    def __call__(self, requests: DataFrame, path: str) -> None:
        folder = StoragePath(requests.sparkSession, path)
        folder.create_folder()
        fetch_partition = partial(
            self._answer_all,
            root=folder.resolved(),
            schema=arrow_schema(TABLE_SCHEMAS["forecast_responses"]),
            # IDs increase across runs, since no run sends as much as one request per nanosecond.
            first_id=time.time_ns(),
        )
        selected_df = requests.select(
            "request_id", "location", "url", "include", "elements"
        )
        partitioned_df = selected_df.repartition(self.connections, "request_id")
        chunk_paths_df = partitioned_df.sortWithinPartitions("request_id").mapInArrow(
            fetch_partition, "chunk string"
        )
        chunk_paths_df.write.format("noop").mode("append").save()

    def _answer_all(
        self,
        batches: Iterator[pa.RecordBatch],
        root: str,
        schema: pa.Schema,
        first_id: int,
    ) -> Iterator[pa.RecordBatch]:
        """Fetch a partition in deterministic chunks, so task retries skip the committed ones."""
        filesystem, folder = get_task_filesystem(root)
        response_ids = count(
            first_id + TaskContext.get().partitionId(), self.connections
        )
        requests = (request for batch in batches for request in batch.to_pylist())
        while chunk := [
            {"response_id": next(response_ids), **r}
            for r in islice(requests, self.chunk_calls)
        ]:
            chunk_path = f"{folder}/part-{chunk[0]['response_id']}.parquet"
            if filesystem.get_file_info(chunk_path).type == fs.FileType.NotFound:
                responses = [request | self.answer(request) for request in chunk]
                temp_path = f"{folder}/.{uuid4().hex}.draft"
                pq.write_table(
                    pa.Table.from_pylist(responses, schema),
                    temp_path,
                    filesystem=filesystem,
                )
                filesystem.move(temp_path, chunk_path)
            yield pa.record_batch({"chunk": [chunk_path]})

    def answer(self, request: dict) -> dict:
        """Send one request synchronously. Failures are returned in the response's `error` field."""
        response = {"fetched_at": datetime.now(timezone.utc).replace(tzinfo=None)}
        if request["url"] is None:
            return {**response, "error": "Not sent: the request has no end date"}
        query = {
            "key": self.access_key,
            "include": request["include"],
            "elements": request["elements"],
        }
        start_time = time.monotonic()
        try:
            url = f"{request['url']}?{urllib.parse.urlencode(query)}"
            status, body = self.transport(url, self.timeout)
            response.update(status=status, body=self._masked(body))
        except Exception as exc:
            response.update(error=self._masked(f"{type(exc).__name__}: {exc}"))
        return {**response, "elapsed_ms": int((time.monotonic() - start_time) * 1000)}

    def _masked(self, text: str) -> str:
        encoded_key = urllib.parse.quote_plus(self.access_key)
        return text.replace(encoded_key, MASK).replace(self.access_key, MASK)
