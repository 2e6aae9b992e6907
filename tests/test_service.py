"""Tests for building and sending API requests. The access key and all responses are fake."""

import io
import json
import urllib.error
import urllib.request
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace
from urllib.parse import quote_plus

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from sunledger.operators import requests, runs, timeline
from sunledger.plans.ingest import jobs
from sunledger.plans.requests.jobs import (
    build_requests,
    plan_history_backfill,
    resume_fetch_run,
)
from sunledger.schema import TABLE_SCHEMAS
from sunledger.sources.arrow import arrow_schema
from sunledger.sources.service import HttpService, fetch_timelines, http_get
from tests.support import create_df, query, collect_dicts, collect_tuples, write_tables

ACCESS_KEY = "made up/key+1"


def make_request(request_id, location="Town,XA", **fields):
    return {
        "request_id": request_id,
        "location": location,
        "requested_at": datetime(2024, 2, 28, 9),
        **fields,
    }


def test_end_date_defaults_to_start_plus_horizon(spark):
    request_rows = [
        make_request(i, horizon_days=days) for i, days in enumerate([0, 1, 2, -1, None])
    ]
    request_rows.append(
        make_request(
            5, horizon_days=9, start_date=date(2024, 1, 1), end_date=date(2024, 1, 2)
        )
    )
    resolved = collect_dicts(
        requests.resolve_horizon(create_df(spark, "forecast_requests", request_rows)),
        "request_id",
    )
    assert [str(row["end_date"]) for row in resolved] == [
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
        "2024-02-27",
        "None",
        "2024-01-02",
    ]


def test_location_is_url_encoded(spark):
    requests_df = create_df(
        spark, "forecast_requests", [make_request(1, "Å b/c+*~%2C,XA", horizon_days=1)]
    )
    assert collect_tuples(
        requests.build_requests(requests_df, "https://example.invalid/t"), "url"
    ) == [
        (
            "https://example.invalid/t/%C3%85%20b%2Fc%2B%2A~%252C,XA/2024-02-28/2024-02-29",
        )
    ]


def test_request_cost_scales_with_horizon_days(spark):
    request_rows = [
        make_request(i, name, horizon_days=days)
        for i, (name, days) in enumerate(zip("abc", [5, 0, -3]))
    ]
    costs = requests.summarize_request_cost(
        create_df(spark, "forecast_requests", request_rows)
    )
    assert collect_tuples(costs, "location", "cost") == [
        ("a", Decimal("0.0120")),
        ("b", 0),
        ("c", 0),
    ]


def test_each_request_is_sent_once_and_failures_are_recorded(spark, tmp_path):
    log_path = tmp_path / "calls.log"

    def transport(url, timeout):
        with open(log_path, "a") as log_file:
            log_file.write(f"{timeout} {url}\n")
        if "/Down/" in url:
            raise TimeoutError(f"no answer from {url}")
        if "/Refused/" in url:
            return 401, "the key made up/key+1 has expired"
        day = {"datetime": "2024-02-28", "hours": [{"datetime": "01:00:00", "temp": 3}]}
        return 200, json.dumps({"days": [day]})

    request_rows = [
        make_request(i, name, horizon_days=0)
        for i, name in enumerate(["Down", "Refused", "Fine"])
    ]
    request_rows = create_df(
        spark, "forecast_requests", [*request_rows, make_request(3, "Endless")]
    )
    service = HttpService(ACCESS_KEY, connections=2, transport=transport)
    responses = fetch_timelines(
        requests.build_requests(request_rows), service, f"{tmp_path}/raw"
    )

    report = runs.build_run_report(
        request_rows, timeline.check_raw_responses(responses)
    )
    outcomes = ["transport_error", "http_error", "ok", "transport_error"]
    assert collect_tuples(report, "request_id", "outcome") == list(enumerate(outcomes))
    hours = timeline.parse_response_hours(responses, ["location"])
    assert collect_tuples(hours, "location", "ts", "temp") == [
        ("Fine", datetime(2024, 2, 28, 1), 3.0)
    ]

    logged_calls = log_path.read_text().splitlines()
    assert len(logged_calls) == 3
    for call in logged_calls:
        assert call.startswith("30 https://")
        assert (
            f"?key={quote_plus(ACCESS_KEY)}&include=hours&elements=name%2Cdatetime%2Ctemp"
            in call
        )
    assert "made" not in repr(collect_dicts(responses)) + repr(service)

    rerun_responses = fetch_timelines(
        requests.build_requests(request_rows), service, f"{tmp_path}/again"
    )
    first_ids = collect_tuples(responses, "response_id")
    rerun_ids = collect_tuples(rerun_responses, "response_id")
    assert len(set(first_ids)) == 4
    assert max(first_ids) < min(rerun_ids)


def test_fetch_without_requests_returns_no_responses(spark, tmp_path):
    calls = requests.build_requests(create_df(spark, "forecast_requests", []))
    assert (
        fetch_timelines(calls, HttpService(ACCESS_KEY), f"{tmp_path}/raw").count() == 0
    )


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "slow down", {}, io.BytesIO("später".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://example.invalid/", 30) == (429, "später")


def test_http_fetch_requires_access_key_and_output_dir(spark, odd, tmp_path):
    (tmp_path / "key").write_text("\n")
    with pytest.raises(ValueError, match="access key"):
        jobs.fetch_forecast_hours(spark, odd, key_file=str(tmp_path / "key"))
    (tmp_path / "key").write_text("MADEUP8")
    with pytest.raises(ValueError, match="output folder"):
        jobs.fetch_forecast_hours(spark, odd, key_file=str(tmp_path / "key"))
    with pytest.raises(ValueError, match="key file"):
        jobs.fetch_forecast_hours(spark, odd, service_url="https://example.invalid/")


def test_access_key_is_read_from_file_and_redacted_in_stored_errors(spark, tmp_path):
    """Use a `file:` URL so the real transport fails offline with an error that includes the URL."""
    data_dir = write_tables(
        tmp_path / "data", forecast_requests=[make_request(1, horizon_days=1)]
    )
    (tmp_path / "key").write_text("MADEUP9\n")
    responses = jobs.fetch_timelines(
        spark,
        data_dir,
        f"{tmp_path}/out",
        key_file=f"{tmp_path}/key",
        service_url=tmp_path.as_uri(),
    )
    [(error,)] = collect_tuples(responses, "error")
    assert "key=***" in error
    assert "MADEUP9" not in error


def test_fetch_writes_hours_and_redacted_raw_responses(spark, odd, tmp_path):
    hours = jobs.fetch_forecast_hours(spark, odd, str(tmp_path))
    stored_hours = spark.read.parquet(f"{tmp_path}/hours.parquet")
    assert stored_hours.count() == hours.count()
    assert dict(stored_hours.dtypes)["preciptype"] == "array<string>"
    raw_responses = repr(
        collect_dicts(spark.read.parquet(f"{tmp_path}/forecast_responses.parquet"))
    )
    assert "key=***" in raw_responses
    assert "MADEUP" not in raw_responses


def test_bad_responses_are_quarantined_and_raise_in_strict_mode(spark, odd, tmp_path):
    with pytest.raises(runs.BadResponseError):
        jobs.forecast_run_report(spark, odd, str(tmp_path), strict=True)
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine.parquet")
    bad_responses = query(
        odd, "FROM judged_responses WHERE outcome NOT IN ('ok', 'empty')"
    )
    assert collect_tuples(quarantine, "response_id", "reason") == sorted(
        zip(bad_responses.response_id, bad_responses.outcome)
    )
    assert "MADEUP" not in repr(collect_dicts(quarantine))
    with pytest.raises(Exception, match="Bad response"):
        jobs.fetch_forecast_hours(spark, odd, strict=True)


def test_declared_extra_fields_pass_through(spark):
    hour = {"datetime": "01:00:00", "date": "2024-05-06", "air.quality": 4}
    body = json.dumps({"days": [{"datetime": "2024-02-28", "hours": [hour]}]})
    responses = create_df(spark, "forecast_responses", [{"body": body}])
    hours = timeline.parse_response_hours(
        responses, [], timeline.build_hour_schema(["temp"], {"air.quality": "int"})
    )
    assert collect_dicts(hours) == [
        {
            "pos": 0,
            "date": date(2024, 5, 6),
            "time": "01:00:00",
            "ts": datetime(2024, 5, 6, 1),
            "datetime": "01:00:00",
            "temp": None,
            "air.quality": 4,
        }
    ]


@pytest.mark.parametrize("job", [resume_fetch_run, plan_history_backfill])
def test_planned_requests_are_valid_input_for_next_run(spark, odd, tmp_path, job):
    planned_df = job(spark, odd, str(tmp_path))
    calls = build_requests(spark, str(tmp_path))
    assert collect_tuples(calls, "start_date", "end_date") == collect_tuples(
        planned_df, "start_date", "end_date"
    )
    assert (
        calls.dropna().select("request_id").distinct().count() == planned_df.count() > 0
    )


def make_failing_transport(limit, log_path):
    """Return a transport that raises SystemExit after `limit` successful calls across all tasks."""

    def transport(url, timeout):
        with open(log_path, "ab") as log_file:
            if log_file.tell() >= limit:
                raise SystemExit("simulated stop")
            log_file.write(b".")
        return 200, '{"days": []}'

    return transport


def test_interrupted_fetch_loses_at_most_one_chunk_per_connection(spark, tmp_path):
    responses_path = f"{tmp_path}/run/forecast_responses.parquet"
    log_path = tmp_path / "calls.log"
    request_rows = [make_request(i, str(i), horizon_days=1) for i in range(400)]
    calls = requests.build_requests(create_df(spark, "forecast_requests", request_rows))
    failing_service = HttpService(
        ACCESS_KEY, 4, transport=make_failing_transport(300, log_path), chunk_calls=10
    )
    with pytest.raises(Exception, match="simulated stop"):
        fetch_timelines(calls, failing_service, responses_path)

    data_dir = write_tables(tmp_path / "data", forecast_requests=request_rows)
    completed_ids = collect_tuples(spark.read.parquet(responses_path), "request_id")
    pending_ids = collect_tuples(
        resume_fetch_run(spark, data_dir, run=f"{tmp_path}/run"), "request_id"
    )
    assert len(completed_ids) > 300 - 4 * 10
    assert sorted(completed_ids + pending_ids) == [(i,) for i in range(400)]

    retry_service = HttpService(
        ACCESS_KEY,
        3,
        transport=make_failing_transport(len(pending_ids), tmp_path / "again.log"),
    )
    responses = fetch_timelines(calls, retry_service, responses_path)
    assert collect_tuples(responses, "request_id") == [(i,) for i in range(400)]


def test_retried_task_skips_committed_chunks(spark, tmp_path, monkeypatch):
    requests_df = create_df(
        spark, "forecast_requests", [make_request(i, horizon_days=1) for i in range(25)]
    )
    batches = requests.build_requests(requests_df).toArrow().to_batches()
    schema = arrow_schema(TABLE_SCHEMAS["forecast_responses"])
    responses_path = tmp_path / "stored"
    responses_path.mkdir()
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )

    def run_task(limit):
        service = HttpService(
            ACCESS_KEY,
            1,
            30,
            make_failing_transport(limit, tmp_path / f"{limit}.log"),
            10,
        )
        list(service._answer_all(batches, f"file:{responses_path}", schema, first_id=0))

    with pytest.raises(SystemExit):
        run_task(23)
    run_task(5)
    assert sorted(pq.read_table(responses_path)["request_id"].to_pylist()) == list(
        range(25)
    )


@pytest.mark.parametrize(
    "tail", [',"x":1', '],"x":[1', ',"value":{"days":[]}', "}", " x", "{}"]
)
def test_json_body_with_trailing_content_is_malformed(spark, tail):
    response_rows = [
        {"response_id": 0, "body": ' {"days":[]}\n'},
        {"body": '{"days":[]}' + tail},
    ]
    validated_df = timeline.check_raw_responses(
        create_df(spark, "forecast_responses", response_rows)
    )
    assert collect_tuples(validated_df, "response_id", "outcome") == [
        (None, "malformed"),
        (0, "empty"),
    ]


def test_keys_become_typed_columns_and_type_mismatches_are_quarantined(spark, tmp_path):
    hours = [
        {
            "datetime": "01:00:00",
            "temp": 1,
            "Temp": "a",
            "a.b": {"c": 1},
            "pos": True,
            "x": None,
        },
        {
            "datetime": "02:00:00",
            "temp": "n/a",
            "a.b": {},
            "date": "2024-05-06",
            "x": None,
        },
    ]
    body = json.dumps({"days": [{"datetime": "2024-02-28", "hours": hours}]})
    responses = [{"response_id": 7, "request_id": 1, "location": "A", "body": body}] * 2
    data_dir = write_tables(
        tmp_path, forecast_responses=responses, forecast_requests=[make_request(1)]
    )
    report = jobs.widen_hourly_table(spark, data_dir, f"{tmp_path}/out")
    assert ("temp", "number", 2, 1, 1, 1.0, 1.0) in collect_tuples(
        report, *report.columns
    )

    wide_df = spark.read.parquet(f"{tmp_path}/out/hours.parquet")
    column_by_key = {
        field.metadata.get("key_name"): field.name for field in wide_df.schema
    }
    assert collect_tuples(
        wide_df, "pos", "date", *map(column_by_key.get, ["temp", "Temp", "a.b", "pos"])
    ) == [
        (0, date(2024, 2, 28), 1.0, "a", [("c", "1")], True),
        (1, date(2024, 5, 6), None, None, [], None),
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine.parquet")
    assert collect_tuples(
        quarantine, "response_id", "pos", "key_name", "value_json"
    ) == [(7, 1, "temp", '"n/a"')]
    fetched_df = jobs.fetch_forecast_hours(spark, data_dir, extra_columns=True)
    assert collect_tuples(fetched_df, "pos", "temp", "temp_2", "pos_2") == [
        (0, 1.0, "a", True),
        (1, None, None, None),
    ]


def test_keys_beyond_column_limit_are_reported_and_quarantined(spark, tmp_path):
    hours = [
        {"datetime": "01:00:00", "temp": 1},
        {"datetime": "02:00:00", "temp": 2, "rare": [3]},
    ]
    body = json.dumps({"days": [{"datetime": "2024-02-28", "hours": hours}]})
    data_dir = write_tables(
        tmp_path / "data", forecast_responses=[{"response_id": 1, "body": body}]
    )
    report = jobs.widen_hourly_table(spark, data_dir, f"{tmp_path}/out", max_columns=2)
    assert collect_tuples(report, "key_name") == [("datetime",), ("rare",), ("temp",)]
    assert spark.read.parquet(f"{tmp_path}/out/hours.parquet").columns[-2:] == [
        "datetime",
        "temp",
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine.parquet")
    assert collect_tuples(quarantine, "key_name", "value_json") == [("rare", "[3]")]
