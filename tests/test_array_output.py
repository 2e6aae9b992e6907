"""Test row coverage, bounds and accuracy of expected, imputed and forecast array output."""

from datetime import datetime

import pytest

from sunledger.plans.chain.jobs import raw_sources_to_power_forecast
from sunledger.plans.power.jobs import complete_meter_series, expected_array_output
from tests.support import (
    copy_with_replacements,
    to_sorted_pandas,
    query,
    collect_tuples,
    write_tables,
)

ARRAY_HOUR_KEY = ["array_id", "ts"]

HISTORY_HOURS_SQL = """
    SELECT array_id, ts, capacity_kw, power_kw, solarradiation, sunelevation,
        sunazimuth + sunelevation + solarradiation IS NULL AS unknown,
        tilt_deg + azimuth_deg IS NOT NULL AS has_angles
    FROM pv_arrays JOIN current_history USING (location)
    LEFT JOIN current_readings USING (array_id, ts)
    WHERE capacity_kw > 0 ORDER BY array_id, ts
"""
ALL_HOURS_SQL = """
    SELECT array_id, ts, capacity_kw, power_kw, CASE
        WHEN power_kw IS NULL THEN 'missing' WHEN power_kw > capacity_kw THEN 'spike'
        WHEN (array_id + day(ts)) % 7 = 0 THEN 'test' ELSE 'measured' END AS status,
        avg(power_kw) FILTER (status = 'measured') OVER (PARTITION BY array_id, hour(ts)) AS usual
    FROM (
        SELECT array_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
        FROM power_readings GROUP BY array_id)
    JOIN pv_arrays USING (array_id) LEFT JOIN current_readings USING (array_id, ts)
    WHERE capacity_kw > 0 ORDER BY array_id, ts
"""
FETCHED_HOURS_SQL = """
    SELECT array_id, ts, request_id, capacity_kw, power_kw
    FROM (
        SELECT asked.location, ts, max(request_id) AS request_id
        FROM good_hours JOIN forecast_requests asked USING (request_id)
        WHERE ts >= '2024-04-10'
            AND response_id IN (SELECT max(response_id) FROM forecast_responses GROUP BY request_id)
        GROUP BY ALL)
    JOIN pv_arrays USING (location) LEFT JOIN current_readings USING (array_id, ts)
    WHERE capacity_kw > 0 ORDER BY array_id, ts
"""


def normalized_mae(predicted, hours):
    return ((predicted - hours.power_kw).abs() / hours.capacity_kw).mean()


def test_expected_output_covers_every_history_hour(spark, any_data, fleet, tmp_path):
    hours = query(any_data, HISTORY_HOURS_SQL)
    result = to_sorted_pandas(
        expected_array_output(spark, any_data, str(tmp_path)), *ARRAY_HOUR_KEY
    )
    assert result[ARRAY_HOUR_KEY].equals(hours[ARRAY_HOUR_KEY])
    assert result.actual_kw.equals(hours.power_kw)
    assert result.expected_kw.isna().equals(hours.unknown)
    max_kw = hours.capacity_kw * (hours.sunelevation > 0)
    assert result.expected_kw.between(0, max_kw)[~hours.unknown].all()

    totals = result.dropna().groupby("array_id")[["actual_kw", "expected_kw"]].sum()
    ratings = to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/ratings.parquet").dropna(), "array_id"
    )
    ratios = (totals.actual_kw / totals.expected_kw)[totals.expected_kw > 0]
    assert ratings.performance_ratio.tolist() == pytest.approx(ratios.tolist())
    if any_data == fleet:
        eval_hours = hours.query(
            "power_kw > 0 and sunelevation > 0 and has_angles and not unknown"
        )
        baseline_kw = eval_hours.capacity_kw * eval_hours.solarradiation / 1000
        assert normalized_mae(result.expected_kw, eval_hours) < 0.55 * normalized_mae(
            baseline_kw, eval_hours
        )


def test_expected_output_reflects_orientation_temperature_wind_and_snow(
    spark, tmp_path
):
    base_array = {
        "location": "A",
        "capacity_kw": 10.0,
        "tilt_deg": 40.0,
        "azimuth_deg": 180.0,
    }
    array_overrides = [{}, {"azimuth_deg": 0.0}, {"bifacial": True}]
    base_weather = {
        "solarradiation": 500.0,
        "sunelevation": 35.0,
        "sunazimuth": 180.0,
        "temp": 40.0,
    }
    weather_overrides = [{}, {"temp": 100.0}, {"windspeed": 30.0}, {"snowdepth": 5.0}]
    history = [
        {
            "row_id": n,
            "name": "A",
            "datetime": datetime(2024, 1, 1 + n, 12),
            **base_weather,
            **override,
        }
        for n, override in enumerate(weather_overrides)
    ]
    arrays = [
        {"array_id": n, **base_array, **override}
        for n, override in enumerate(array_overrides)
    ]
    data_dir = write_tables(tmp_path, history_hours=history, pv_arrays=arrays)
    result = to_sorted_pandas(expected_array_output(spark, data_dir), *ARRAY_HOUR_KEY)
    south, north, bifacial = result.expected_kw.to_numpy().reshape(3, 4)
    mild, hot, windy, _ = south
    assert hot < mild < windy
    assert (north < south / 2).all()
    assert 1 < bifacial[0] / south[0] < bifacial[3] / south[3]


def test_completed_series_covers_every_hour(spark, any_data, fleet, tmp_path):
    hours = query(any_data, ALL_HOURS_SQL)
    result = to_sorted_pandas(
        complete_meter_series(spark, any_data, str(tmp_path)), *ARRAY_HOUR_KEY
    )
    compared_columns = [*ARRAY_HOUR_KEY, "status", "power_kw"]
    assert result[compared_columns].equals(hours[compared_columns])
    is_measured = hours.status == "measured"
    is_imputed = hours.status.isin(["missing", "spike"])
    assert result.estimate_kw.isna().equals(is_measured)
    assert result.estimate_kw.between(0, hours.capacity_kw)[~is_measured].all()
    assert result.filled_kw.equals(
        result.estimate_kw.where(is_imputed, result.power_kw)
    )

    monthly_energy = to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/monthly_energy.parquet"), "month"
    )
    assert monthly_energy.estimated_kwh.sum() == pytest.approx(
        result.filled_kw[is_imputed].sum()
    )
    assert monthly_energy.metered_kwh.sum() == pytest.approx(
        result.filled_kw[~is_imputed].sum()
    )
    if any_data == fleet:
        eval_hours = hours.query("status == 'test' and power_kw > 0").dropna()
        assert normalized_mae(result.estimate_kw, eval_hours) < 0.4 * normalized_mae(
            eval_hours.usual, eval_hours
        )


def test_spikes_and_holdout_days_do_not_affect_estimates(spark, fleet, tmp_path):
    perturbed_sql = """
        SELECT reading.* REPLACE (CASE
            WHEN power_kw > capacity_kw THEN power_kw * 9
            WHEN (array_id + day(ts)) % 7 = 0 THEN power_kw / 3 ELSE power_kw END AS power_kw)
        FROM power_readings reading LEFT JOIN pv_arrays USING (array_id)
    """
    before, after = (
        to_sorted_pandas(complete_meter_series(spark, data_dir), *ARRAY_HOUR_KEY)
        .estimate_kw.dropna()
        .tolist()
        for data_dir in (
            fleet,
            copy_with_replacements(fleet, tmp_path, power_readings=perturbed_sql),
        )
    )
    assert after == pytest.approx(before)


def test_pipeline_predicts_every_fetched_hour(spark, any_data, fleet, tmp_path):
    hours = query(any_data, FETCHED_HOURS_SQL)
    result = to_sorted_pandas(
        raw_sources_to_power_forecast(spark, any_data, str(tmp_path)), *ARRAY_HOUR_KEY
    )
    assert result[[*ARRAY_HOUR_KEY, "request_id"]].equals(
        hours[[*ARRAY_HOUR_KEY, "request_id"]]
    )
    assert result.actual_kw.equals(hours.power_kw)
    assert len(result) and result.predicted_kw.between(0, hours.capacity_kw).all()

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/{name}.parquet")

    daily_energy = to_sorted_pandas(read_output("daily_energy"), "date")
    assert daily_energy.predicted_kwh.sum() == pytest.approx(result.predicted_kw.sum())
    assert read_output("rejected_lines").count() and read_output("quarantine").count()
    if any_data == fleet:
        eval_hours = hours.query("power_kw > 0")
        baseline_kw = (
            eval_hours.power_kw / eval_hours.capacity_kw
        ).mean() * eval_hours.capacity_kw
        assert normalized_mae(result.predicted_kw, eval_hours) < 0.6 * normalized_mae(
            baseline_kw, eval_hours
        )


def test_pipeline_trains_only_on_earlier_hours_and_shared_predictors(
    spark, fleet, tmp_path
):
    no_wind_sql = "SELECT * REPLACE (replace(content, 'windspeed', 'w') AS content) FROM history_files"
    replacements = {
        "power_readings": "SELECT * REPLACE (if(ts < '2024-04-10', power_kw, 1) AS power_kw)",
        "forecast_responses": "SELECT * REPLACE (replace(body, 'windspeed', 'w') AS body)",
    }
    replacements = {
        name: f"{select_clause} FROM {name}"
        for name, select_clause in replacements.items()
    }
    predictions = []
    for name, overrides in [("plain", {}), ("changed", replacements)]:
        data_dir = copy_with_replacements(
            fleet, tmp_path / name, history_files=no_wind_sql, **overrides
        )
        result = raw_sources_to_power_forecast(spark, data_dir, f"{data_dir}/out")
        predictions.append(
            to_sorted_pandas(result, *ARRAY_HOUR_KEY).predicted_kw.tolist()
        )
        unused_df = spark.read.parquet(f"{data_dir}/out/predictors.parquet").where(
            "NOT used"
        )
        assert collect_tuples(unused_df, "predictor") == [("windspeed",)]
    assert predictions[0] == pytest.approx(predictions[1], rel=1e-4, abs=1e-4)
