"""Streaming sinks for forecast service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators.runs import get_failed_responses, redact_responses
from sunledger.operators.timeline import (
    check_responses,
    decode_payloads,
    flatten_hours,
    build_hour_schema,
    is_http_error,
    add_hour_keys,
)
from sunledger.schema import PREDICTORS
from sunledger.sources.versioned import VersionedTable
from sunledger.sources.workspace import materialized
from sunledger.streaming.ledger import deduplicate_batch, filter_new_rows

TOO_MANY_REQUESTS = 429


class ResponseIngest:
    """Appends each valid response's hourly rows exactly once and quarantines failed responses."""

    def __init__(self, spark: SparkSession, folder: str):
        self.hours = VersionedTable(spark, f"{folder}/hours", "fetched_at")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine", "fetched_at")
        self._seen = VersionedTable(spark, f"{folder}/seen", "fetched_at")

    def __call__(self, responses: DataFrame, batch: int) -> None:
        weather_columns = ["source", *PREDICTORS]
        metadata_columns = ["location", "fetched_at"]
        decoded_df = decode_payloads(
            filter_new_rows(self._seen, responses, ["response_id"]),
            build_hour_schema(weather_columns),
        )
        with materialized(redact_responses(check_responses(decoded_df))) as checked_df:
            hours_df = add_hour_keys(
                flatten_hours(checked_df, ["response_id", *metadata_columns])
            )
            self.hours.add(
                hours_df.select(
                    "response_id", "pos", *metadata_columns, "ts", *weather_columns
                ),
                batch,
            )
            self.quarantine.add(get_failed_responses(checked_df), batch)
            # Update the ledger last, so a retry after an earlier failure gets the same responses.
            self._seen.add(checked_df.select("response_id", "fetched_at"), batch)


class ServiceHealth:
    """Maintains the service's call counts, error counts and latency over sliding windows."""

    COLUMNS = ("response_id", "fetched_at", "elapsed_ms", "status", "error")
    _COUNTS = ("calls", "transport_errors", "http_errors", "throttled")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "6 hours",
        slide: str = "1 hour",
    ):
        self.windows = VersionedTable(
            spark, f"{folder}/windows", "window_start", ["window_start"]
        )
        self._calls = VersionedTable(spark, f"{folder}/calls", "fetched_at")
        self._window = F.window("fetched_at", length, slide)

    def __call__(self, responses: DataFrame, batch: int) -> None:
        has_response = F.col("error").isNull()
        calls_df = responses.select(
            "response_id",
            "fetched_at",
            "elapsed_ms",
            has_response.alias("answered"),
            F.when(has_response, F.col("status")).alias("status"),
        )
        with deduplicate_batch(
            self._calls, calls_df, ["response_id"], batch
        ) as new_calls_df:
            metrics_df = new_calls_df.groupBy(
                self._window["start"].alias("window_start")
            ).agg(
                F.count("*").alias("calls"),
                F.count_if(~F.col("answered")).alias("transport_errors"),
                F.count_if(is_http_error()).alias("http_errors"),
                F.count_if(F.col("status") == TOO_MANY_REQUESTS).alias("throttled"),
                F.count("elapsed_ms").alias("timed_calls"),
                F.sum("elapsed_ms").alias("elapsed_ms"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
            if self.windows.exists:
                days = self.windows.days_of(metrics_df)
                window_keys_df = metrics_df.select("window_start")
                metrics_df = metrics_df.unionByName(
                    self.windows.read_days(days, window_keys_df)
                )
            self.windows.add(self._add_up(metrics_df), batch)

    def report(self) -> DataFrame:
        mean_latency = F.try_divide("elapsed_ms", "timed_calls").alias(
            "mean_elapsed_ms"
        )
        return self.windows.read().select(
            "window_start", *self._COUNTS, mean_latency, "max_elapsed_ms"
        )

    def _add_up(self, metrics_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in (*self._COUNTS, "timed_calls", "elapsed_ms")
        ]
        return metrics_df.groupBy("window_start").agg(
            *sums, F.max("max_elapsed_ms").alias("max_elapsed_ms")
        )
