"""Tests that incremental table updates avoid unnecessary shuffles and handle edge-case rows."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from sunledger.plans.live.jobs import stream_forecast_verification
from sunledger.sources.workspace import materialized
from tests.support import append_file, collect_tuples

NOON = datetime(2024, 3, 2, 12)
NEXT_NOON = datetime(2024, 3, 3, 12)


@pytest.fixture
def plans_writing(monkeypatch, capsys):
    """Return a function that lists the physical plans of all writes so far to a named versioned table."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def record_plan_and_write(writer, path):
        capsys.readouterr()
        writer._df.explain()
        plans[path] = capsys.readouterr().out
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return lambda table_name: [
        plan for path, plan in plans.items() if f"/{table_name}/data/" in path
    ]


def make_history_rows(*rows):
    return [
        dict(zip(["row_id", "name", "datetime", "solarradiation"], row)) for row in rows
    ]


def make_history_file(location, *rows):
    content = "\n".join(
        [
            "datetime,solarradiation",
            *(f"{ts:%FT%T},{radiation}" for ts, radiation in rows),
        ]
    )
    return {
        "file_id": 1,
        "location": location,
        "saved_at": NEXT_NOON,
        "content": content,
    }


def make_forecast(snapshot_id, location, radiation):
    time_fields = {
        "issued_at": datetime(2024, 3, 1),
        "date": NOON.date(),
        "time": "12:00:00",
        "pos": 36,
    }
    values = {"source": "fcst", "solarradiation": radiation}
    return {"snapshot_id": snapshot_id, "location": location, **time_fields, **values}


def run_verification(spark, data_dir, forecasts, history):
    append_file(data_dir, "forecast_hours", forecasts)
    append_file(data_dir, "history_hours", history)
    return stream_forecast_verification(spark, str(data_dir), f"{data_dir}/out")


def test_new_month_is_read_without_shuffle(spark, tmp_path, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialized(df)

    monkeypatch.setattr(
        "sunledger.streaming.forecasts.materialized", explain_and_materialize
    )
    run_verification(
        spark, tmp_path, [], make_history_rows((1, "A", datetime(2024, 2, 1), 1.0))
    )
    matches = run_verification(
        spark,
        tmp_path,
        [make_forecast(1, "A", 5.0)],
        make_history_rows((2, "A", NOON, 1)),
    )
    matches.explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 3
    assert "Exchange" not in plans
    assert collect_tuples(matches, "row_id", "error") == [(2, 4.0)]


def test_verification_handles_empty_duplicate_and_late_batches(spark, tmp_path):
    def run_batch(forecasts, *history):
        matches = run_verification(
            spark, tmp_path, forecasts * 2, make_history_rows(*history) * 2
        )
        return collect_tuples(matches, "snapshot_id", "row_id", "error")

    forecasts = [
        make_forecast(1, "A", 5.0),
        make_forecast(2, None, 5.0),
        make_forecast(3, "B", None),
    ]
    null_key_rows = [(8, None, NOON, 1.0), (9, "A", None, 1.0)]
    assert run_batch([]) == []
    assert run_batch(forecasts, (2, "A", NOON, 1.0), *null_key_rows) == [(1, 2, 4.0)]
    late_rows = [(1, "A", NOON, 0.0), (3, "A", NOON, 2.0), (4, "B", NOON, 1.0)]
    next_month_row = (5, "A", datetime(2024, 4, 2, 12), 9.0)
    assert run_batch(forecasts[:1], *late_rows, next_month_row) == [
        (1, 3, 3.0),
        (3, 4, None),
    ]
