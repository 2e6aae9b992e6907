"""Tests for detecting and correcting temporary clock shifts, using synthetic faults."""

from datetime import date, timedelta
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.operators.history import current_history
from sunledger.operators.warping import find_min_cost_path
from sunledger.plans.reconcile.jobs import track_clock_shifts
from sunledger.sources.tables import Tables
from tests.support import (
    copy_with_replacements,
    collect_dicts,
    collect_tuples,
    write_tables,
)
from tests.test_alignment import HOURS, make_weather

COSTS = st.lists(
    st.lists(st.integers(0, 9), min_size=3, max_size=3), min_size=1, max_size=6
)


@given(COSTS, st.integers(0, 12))
@settings(deadline=None, database=None)
def test_min_cost_path_matches_brute_force(costs, change_cost):
    def compute_path_cost(path):
        changes = sum(
            previous != current for previous, current in zip([1, *path], path)
        )
        return changes * change_cost + sum(
            row[column] for row, column in zip(costs, path)
        )

    best_path = find_min_cost_path(np.array(costs, float), change_cost).tolist()
    assert compute_path_cost(best_path) == min(
        map(compute_path_cost, product(range(3), repeat=len(costs)))
    )


def test_days_without_sunlight_have_zero_shift():
    assert find_min_cost_path(np.zeros((4, 5)), 0).tolist() == [2] * 4


def test_detects_shifted_period_and_corrects_only_its_hours(spark, tmp_path):
    hours = [HOURS[0] + timedelta(hours=n) for n in range(20 * 24)]
    history, forecasts = [], []
    for snapshot_id, location in enumerate(["clean", "late", "unforecast"]):
        for pos, hour in enumerate(hours):
            lag = timedelta(
                hours=3 if location == "late" and 15 <= hour.day <= 21 else 0
            )
            history_keys = {"row_id": len(history), "name": location, "datetime": hour}
            history.append({**make_weather(hour - lag), **history_keys})
            time_fields = {
                "date": hour.date(),
                "time": f"{hour:%H:%M:%S}",
                "issued_at": hours[0],
            }
            forecast_keys = {
                "snapshot_id": snapshot_id,
                "location": location,
                "pos": pos,
            }
            forecasts += [{**make_weather(hour), **time_fields, **forecast_keys}] * (
                2 - snapshot_id
            )
    data_dir = write_tables(
        tmp_path / "data", history_hours=history, forecast_hours=forecasts
    )

    periods = track_clock_shifts(spark, data_dir, f"{tmp_path}/out")
    actual = collect_tuples(
        periods, "location", "first_day", "last_day", "shift_hours", "radiation_gap"
    )
    assert [
        (site, first.day, last.day, *rest) for site, first, last, *rest in actual
    ] == [
        ("clean", 9, 28, 0, 0),
        ("late", 9, 14, 0, 0),
        ("late", 15, 21, -3, 0),
        ("late", 22, 28, 0, 0),
    ]
    corrected_df = spark.read.parquet(f"{tmp_path}/out/history.parquet")
    assert collect_tuples(corrected_df, "location", "ts", "temp") == [
        (location, hour, make_weather(hour)["temp"])
        for location in ("clean", "late", "unforecast")
        for hour in hours
        if not (location == "late" and hour.day == 21 and hour.hour >= 21)
    ]


def test_distinguishes_one_hour_shift_from_forecast_error(spark, fleet, tmp_path):
    change_date = date(2024, 4, 1)
    shift_condition = f"name < 'M' AND datetime >= '{change_date}'"
    shifted_expr = f"datetime + to_hours(if({shift_condition}, 1, 0))"
    history_sql = f"SELECT * REPLACE ({shifted_expr} AS datetime) FROM history_hours"
    data_dir = copy_with_replacements(
        fleet, tmp_path / "data", history_hours=history_sql
    )
    periods = track_clock_shifts(spark, data_dir, f"{tmp_path}/out")

    latest_periods = {
        period["location"]: period for period in collect_dicts(periods, "first_day")
    }
    shifts = {
        location: period["shift_hours"] for location, period in latest_periods.items()
    }
    assert shifts == {location: -(location < "M") for location in latest_periods}
    assert set(shifts.values()) == {0, -1}
    assert periods.filter("location >= 'M' AND shift_hours != 0").isEmpty()

    # Comparable data starts later at some sites, so their periods can only bound the change date.
    lower_bound = change_date - timedelta(2)
    upper_bound = change_date + timedelta(2)
    assert periods.filter(f"shift_hours != 0 AND first_day < '{lower_bound}'").isEmpty()
    assert periods.filter(
        f"location < 'M' AND shift_hours = 0 AND last_day >= '{upper_bound}'"
    ).isEmpty()
    corrected_df = spark.read.parquet(f"{tmp_path}/out/history.parquet")
    original_df = current_history(Tables(spark, fleet)["history_hours"], ["row_id"])
    actual_df, expected_df = (
        df.filter(f"date(ts) < '{lower_bound}'") for df in (corrected_df, original_df)
    )
    assert collect_tuples(actual_df, "row_id", "ts") == collect_tuples(
        expected_df, "row_id", "ts"
    )
