"""Tests that injected clock shifts and unit errors are detected and fixed, and clean sites are unchanged."""

from datetime import datetime, timedelta

import pytest

from sunledger.operators.alignment import find_offsets
from sunledger.plans.reconcile.jobs import repair_clock_and_units
from sunledger.sources.arrow import create_small_dataframe
from tests.support import collect_tuples, write_tables

HOURS = [datetime(2024, 3, 9) + timedelta(hours=n) for n in range(72)]


def make_weather(ts):
    solar_radiation = max(0, 7 - abs(ts.hour - 12)) * (50.0 + ts.day)
    return {"temp": 30.0 + ts.hour, "solarradiation": solar_radiation}


def test_detects_and_repairs_injected_faults(spark, tmp_path):
    faults = {
        "clean": (0, "F"),
        "late": (5, "F"),
        "metric": (0, "C"),
        "both": (-12, "C"),
    }
    history, forecasts = [], []
    for snapshot_id, (location, (lag, unit)) in enumerate(
        {**faults, "unforecast": (0, "F")}.items()
    ):
        for pos, hour in enumerate(HOURS):
            ground_truth = make_weather(hour)
            temp = (
                (ground_truth["temp"] - 32) / 1.8
                if unit == "C"
                else ground_truth["temp"]
            )
            observed = {
                "name": location,
                "datetime": hour + timedelta(hours=lag),
                "temp": temp,
            }
            history.append({**ground_truth, **observed, "row_id": len(history)})
            if location in faults or pos < 23:
                time_fields = {
                    "date": hour.date(),
                    "time": f"{hour:%H:%M:%S}",
                    "issued_at": HOURS[0],
                }
                key_fields = {
                    "snapshot_id": snapshot_id,
                    "location": location,
                    "pos": pos,
                }
                forecasts.append(
                    {
                        **ground_truth,
                        **time_fields,
                        **key_fields,
                        "temp": ground_truth["temp"] + 2,
                    }
                )
    data_dir = write_tables(
        tmp_path / "data", history_hours=history, forecast_hours=forecasts
    )

    offsets_df = repair_clock_and_units(spark, data_dir, f"{tmp_path}/out")
    assert collect_tuples(
        offsets_df, "location", "shift_hours", "unit", "pairs"
    ) == sorted(
        (location, -lag, unit, len(HOURS)) for location, (lag, unit) in faults.items()
    )
    repaired_rows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/history.parquet"), "ts", "temp"
    )
    assert [ts for ts, _ in repaired_rows] == sorted(HOURS * 5)
    assert [temp for _, temp in repaired_rows] == pytest.approx(
        [make_weather(ts)["temp"] for ts, _ in repaired_rows]
    )


def test_breaks_shift_ties_by_smallest_magnitude_then_lowest_value(spark):
    def make_series_df(phase):
        rows = [("flat", hour, -40.0, 0.0) for hour in HOURS]
        rows += [
            ("blinking", hour, -40.0, (hour.hour + phase) % 2 * 9.0) for hour in HOURS
        ]
        return create_small_dataframe(
            spark,
            rows,
            "location string, ts timestamp_ntz, temp double, solarradiation double",
        )

    offsets_df = find_offsets(make_series_df(0), make_series_df(1))
    assert collect_tuples(offsets_df, "location", "shift_hours", "unit") == [
        ("blinking", -1, "F"),
        ("flat", 0, "F"),
    ]
