"""Test error bounds of sketches, clustering and nearest-neighbour search against brute force."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from sunledger import settings
from sunledger.models import analogs
from sunledger.models.day_types import cluster_day_types
from sunledger.plans.accuracy.jobs import approx_radiation_error_bands
from sunledger.plans.archive.jobs import (
    approx_archive_coverage,
    approx_feature_quantiles,
)
from sunledger.plans.climate.jobs import approx_analog_days, weather_day_types
from sunledger.plans.power.jobs import robust_array_gain
from sunledger.schema import PREDICTORS
from sunledger.sources.arrow import create_small_dataframe
from tests.support import (
    create_df,
    to_sorted_pandas,
    query,
    collect_dicts,
    collect_tuples,
)


def assert_quantiles(result, values, keys):
    groups = {key: rows.value.to_numpy() for key, rows in values.dropna().groupby(keys)}
    estimates = collect_dicts(result)
    assert len(estimates) == len(groups) > 0
    for row in estimates:
        group = groups[tuple(row.pop(key) for key in keys)]
        assert row.pop("n") == len(group)
        assert list(row.values()) == sorted(row.values())
        for name, estimate in row.items():
            rank = int(name[1:]) / 100 * len(group)
            tolerance = 0.002 * len(group) + 1
            assert (group < estimate).sum() <= rank + tolerance
            assert (group <= estimate).sum() >= rank - tolerance


def load_daily_profiles(data_dir, source, column):
    return query(
        data_dir,
        f"""SELECT location, ts::DATE AS date, list({column} ORDER BY ts) AS profile FROM {source}
        WHERE hour(ts) BETWEEN 8 AND 17 GROUP BY ALL HAVING count({column}) = 10 ORDER BY ALL""",
    )


def assert_analogs(result, targets, candidates):
    analogs_by_location = dict(
        list(to_sorted_pandas(result, "rank").groupby("location"))
    )
    assert analogs_by_location
    for location, day, profile in targets.itertuples(index=False):
        earlier_days = candidates[candidates.date < day]
        exact_distances = {
            (d.location, d.date): np.linalg.norm(d.profile - profile)
            for d in earlier_days.itertuples()
        }
        if exact_distances:
            rows = analogs_by_location.pop(location)
            nearest_distances = np.array(sorted(exact_distances.values())[:5])
            analog_keys = list(zip(rows.analog_location, rows.analog_date))
            assert list(rows["rank"]) == list(range(1, len(set(analog_keys)) + 1))
            assert list(rows.distance) == pytest.approx(
                [exact_distances[key] for key in analog_keys]
            )
            assert rows.distance.is_monotonic_increasing
            assert (
                rows.distance.to_numpy()
                <= analogs.SEARCH_SLACK_FACTOR * nearest_distances + 1e-9
            ).all()
    assert not analogs_by_location


def test_monthly_quantiles(spark, any_data):
    hours = query(
        any_data,
        "SELECT date_trunc('month', date)::DATE AS month, * FROM forecast_hours",
    )
    values = hours.melt("month", PREDICTORS, "element")
    assert_quantiles(
        approx_feature_quantiles(spark, any_data), values, ["month", "element"]
    )


def test_radiation_error_bands(spark, any_data):
    values = query(
        any_data,
        """SELECT lead_days, f.solarradiation - h.solarradiation AS value,
            CASE WHEN f.cloudcover < 25 THEN 'clear' WHEN f.cloudcover < 75 THEN 'broken'
                WHEN f.cloudcover >= 75 THEN 'overcast' END AS sky
        FROM forecast_rows f JOIN current_history h USING (location, ts)
        WHERE f.source = 'fcst' AND f.sunelevation > 0""",
    )
    assert_quantiles(
        approx_radiation_error_bands(spark, any_data), values, ["lead_days", "sky"]
    )


def test_archive_coverage(spark, any_data, tmp_path):
    exact = query(
        any_data,
        """SELECT period, count(*) AS row_count, count(DISTINCT location) AS locations,
            count(DISTINCT (location, date, time)) AS location_hours,
            count(DISTINCT issued_at::DATE) AS days
        FROM (SELECT unnest([strftime(issued_at, '%Y-%m'), 'all']) AS period, * FROM forecast_hours)
        GROUP BY period ORDER BY period""",
    )
    result = to_sorted_pandas(
        approx_archive_coverage(spark, any_data, str(tmp_path)), "period"
    )
    assert result[["period", "row_count"]].equals(exact[["period", "row_count"]])
    for column in ("locations", "location_hours"):
        assert list(result[column]) == pytest.approx(list(exact[column]), rel=0.03)
    assert (
        spark.read.parquet(f"{tmp_path}/daily_coverage.parquet").count()
        == exact.days.iloc[-1]
    )


def test_day_type_clustering_converges(spark, any_data, tmp_path):
    result = to_sorted_pandas(
        weather_day_types(spark, any_data, str(tmp_path)), "location", "date"
    )
    days = load_daily_profiles(any_data, "current_history", "cloudcover")
    assert result[["location", "date"]].equals(days[["location", "date"]])

    points = np.stack(days.profile)
    centroids = np.stack(
        [points[result.day_type == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(result.mean_cloud, points.mean(axis=1))
    assert np.allclose(result.distance, distances[result.index, result.day_type])
    assert (np.diff(centroids.mean(axis=1)) > 0).all()
    assert (distances.argmin(axis=1) == result.day_type).mean() >= 0.99

    quantile_buckets = np.array_split(points[np.argsort(result.mean_cloud)], 5)
    assert (result.distance**2).sum() <= sum(
        ((b - b.mean(axis=0)) ** 2).sum() for b in quantile_buckets
    )
    saved_centroids = to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/mean_profiles.parquet"), "day_type"
    )
    assert np.allclose(np.stack(saved_centroids.cloudcover), centroids)


@pytest.mark.parametrize("distinct, types", [(1, 1), (3, 3), (7, 5)])
def test_day_type_clustering_handles_duplicate_profiles_and_tied_means(
    spark, distinct, types
):
    cloudy_hours = [8] * 30 + list(range(8, 8 + distinct))
    hours = [
        {
            "name": "A",
            "datetime": datetime(2024, 1, 1, hour) + timedelta(day),
            "cloudcover": 0.1 + 50 * (hour == cloudy_hour),
        }
        for day, cloudy_hour in enumerate(cloudy_hours)
        for hour in range(8, 18)
    ]
    assignments_df, centroids = cluster_day_types(
        create_df(spark, "history_hours", hours)
    )
    assert len(centroids) == types
    assert set(collect_tuples(assignments_df, "day_type")) == {
        (cluster_id,) for cluster_id in range(types)
    }


def test_analog_days(spark, any_data):
    day_ahead_sql = """(FROM newest_snapshot_rows WHERE lead_days = 1
        QUALIFY row_number() OVER (PARTITION BY location, ts ORDER BY pos DESC) = 1)"""
    targets = load_daily_profiles(any_data, day_ahead_sql, "solarradiation")
    candidates = load_daily_profiles(any_data, "current_history", "solarradiation")
    assert_analogs(approx_analog_days(spark, any_data), targets, candidates)


@pytest.mark.parametrize("days_per_task", [100_000, 6])
def test_analog_search_across_many_cells(spark, monkeypatch, configure, days_per_task):
    """A third of all profiles are identical, and some targets predate nearly all candidates."""
    monkeypatch.setattr(analogs, "VISITS_PER_TASK", 7)
    configure({settings.SLICE_ROWS: days_per_task})
    rng = np.random.default_rng(0)

    def make_profiles(count, first_day):
        values = rng.normal(size=(count, 3)) @ rng.normal(size=(3, 10))
        values *= rng.random((count, 1)) > 0.33
        dates = [first_day + timedelta(i * i // count) for i in range(count)]
        return pd.DataFrame(
            {"location": map(str, range(count)), "date": dates, "profile": list(values)}
        )

    targets = make_profiles(90, date(2023, 12, 28))
    candidates = make_profiles(900, date(2024, 1, 1))
    candidates.loc[:2, "date"] = date(2023, 12, 29)
    schema = "location string, date date, profile array<double>"
    dfs = [
        create_small_dataframe(spark, rows.itertuples(index=False), schema)
        for rows in (targets, candidates)
    ]
    assert_analogs(
        analogs.find_nearest_days(*dfs, count=5, days_per_cell=16), targets, candidates
    )


@pytest.mark.parametrize("hours_per_part", [100_000, 200])
def test_robust_gain_minimises_loss(spark, any_data, configure, hours_per_part):
    configure({settings.SLICE_ROWS: hours_per_part})
    samples = query(
        any_data,
        """SELECT array_id, solarradiation / 1000 AS x, target AS y FROM metered_hours
        WHERE solarradiation BETWEEN 200 AND 1500
        QUALIFY count(*) OVER (PARTITION BY array_id) >= 10""",
    )
    result = collect_dicts(robust_array_gain(spark, any_data), "array_id")
    assert [row["array_id"] for row in result] == sorted(set(samples.array_id))
    for row, (_, group) in zip(result, samples.groupby("array_id")):
        residuals = [group.y - (row["gain"] + step) * group.x for step in (-1e-7, 1e-7)]
        neg_gradient_below, neg_gradient_above = [
            (group.x * r / np.hypot(0.05, r)).sum() for r in residuals
        ]
        assert neg_gradient_below > 0 > neg_gradient_above
        assert row["hours"] == len(group)
        assert row["plain_gain"] == pytest.approx(
            (group.x * group.y).sum() / (group.x**2).sum()
        )
