"""Test that the live model is replaced only after sustained drift in power output."""

from datetime import datetime, timedelta

import pandas as pd
import pytest

from sunledger.models.regression import predict
from sunledger.plans.live.jobs import stream_retrain_on_drift
from sunledger.schema import PREDICTORS
from sunledger.sources.tables import Tables
from sunledger.streaming.drift import DriftMonitor
from tests.support import create_df, append_file, query, collect_dicts

START = datetime(2024, 1, 20)


def daylight_hours(days):
    return [
        START + timedelta(days=day, hours=hour) for day in days for hour in range(8, 18)
    ]


def make_weather(ts):
    return {
        **dict.fromkeys(PREDICTORS, 1.0),
        "sunelevation": 40.0,
        "solarradiation": 50.0 * ts.hour,
    }


def make_forecast(ts):
    time_fields = {
        "issued_at": ts - timedelta(1),
        "date": ts.date(),
        "time": f"{ts:%T}",
    }
    return {"location": "A", **time_fields, **make_weather(ts)}


def make_readings(days, gain):
    return [
        {
            "reading_id": 1,
            "array_id": array_id,
            "ts": ts,
            "power_kw": gain * ts.hour / 20 + 0.01 * (ts.hour % 2),
        }
        for ts in daylight_hours(days)
        for array_id in range(3)
    ]


def test_stream_scores_every_day_and_promotes_challenger_on_sustained_drift(
    spark, tmp_path
):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/out"
    hours = daylight_hours(range(30))
    arrays = [{"array_id": n, "location": "A", "capacity_kw": 1.0} for n in range(3)]
    append_file(data_dir, "pv_arrays", arrays)
    append_file(
        data_dir,
        "history_hours",
        [{"name": "A", "datetime": ts, **make_weather(ts)} for ts in hours],
    )
    append_file(data_dir, "forecast_hours", map(make_forecast, hours))

    future_readings = [
        {"array_id": n, "ts": datetime(2030, 1, 1), "power_kw": 1.0} for n in (0, 99)
    ]
    # Day 8 is corrected upwards, so a challenger trained on it has a higher error after output drops.
    corrections = [{**reading, "reading_id": 2} for reading in make_readings([8], 1.1)]
    stable = make_readings(range(12), 1)
    drifted = make_readings(range(12, 20), 0.5)
    for batch in (
        future_readings + stable[:30],
        stable[30:190],
        stable[190:],
        corrections + drifted,
    ):
        append_file(data_dir, "power_readings", batch)
        decisions_df = stream_retrain_on_drift(
            spark, data_dir, output_dir, test_days=2, training_days=3
        )

    log = collect_dicts(decisions_df, "day")
    assert [(row["day"], row["day_examples"]) for row in log] == [
        (START.date() + timedelta(day), 30) for day in range(20)
    ]
    assert [row["action"] for row in log] == [
        *["waiting"] * 3,
        "trained",
        *["kept"] * 8,
        "rejected",
        "degraded",
        "promoted",
        "degraded",
        "promoted",
        *["kept"] * 3,
    ]
    assert log[14]["challenger_mae"] < log[14]["live_mae"]
    model = DriftMonitor(Tables(spark, data_dir), output_dir).model_in_service()
    noon_df = create_df(spark, "history_hours", [make_weather(START.replace(hour=12))])
    assert predict(model, noon_df).first().predicted == pytest.approx(0.3, abs=0.02)


def test_stream_logs_decision_for_every_day_with_forecasts(spark, fleet):
    log = collect_dicts(stream_retrain_on_drift(spark, fleet), "day")
    not_null_predicate = " AND ".join(f"f.{name} IS NOT NULL" for name in PREDICTORS)
    expected = query(
        fleet,
        f"""SELECT ts::DATE AS day FROM labelled_hours JOIN day_ahead_rows f USING (location, ts)
        WHERE {not_null_predicate} GROUP BY day ORDER BY day""",
    )
    assert [row["day"] for row in log] == [
        day.date() for day in map(pd.Timestamp, expected.day)
    ]
    assert len({row["batch_id"] for row in log}) > 1
    assert log[-1]["model_version"] >= 1
    assert log[-1]["live_mae"] < 0.15
