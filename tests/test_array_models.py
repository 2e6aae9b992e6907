"""Accuracy and data leakage tests for the power nowcast and panel orientation estimates."""

from datetime import datetime

import numpy as np
import pytest

from sunledger.plans.learning.jobs import next_hour_power_nowcast
from sunledger.plans.power.jobs import estimate_panel_orientation
from tests.support import (
    assert_same_rows,
    copy_with_replacements,
    to_sorted_pandas,
    query,
    run_sql,
)

ACTUAL_AND_LAST_POWER_SQL = """
    WITH hours AS (
        SELECT array_id, ts, power_kw AS actual_kw
        FROM power_readings JOIN pv_arrays USING (array_id)
        WHERE capacity_kw > 0 AND ts >= '2024-04-10'
        QUALIFY row_number() OVER (PARTITION BY array_id, ts ORDER BY reading_id DESC) = 1)
    SELECT h.*, r.ts AS last_ts, r.power_kw AS last_kw
    FROM hours h
    LEFT JOIN (FROM power_readings WHERE power_kw IS NOT NULL) r
        ON r.array_id = h.array_id AND r.ts < h.ts AND r.received_at < h.ts
    QUALIFY row_number() OVER (
        PARTITION BY h.array_id, h.ts ORDER BY r.ts DESC, r.reading_id DESC) = 1"""


@pytest.fixture(scope="module")
def nowcasts(spark, fleet):
    return to_sorted_pandas(next_hour_power_nowcast(spark, fleet), "array_id", "ts")


def test_every_hour_has_last_known_reading_and_prediction(spark, any_data, configure):
    configure({"spark.sunledger.blockHours": 100})
    result = next_hour_power_nowcast(spark, any_data).toArrow()
    assert_same_rows(
        result.drop_columns("predicted_kw"),
        run_sql(any_data, ACTUAL_AND_LAST_POWER_SQL),
    )
    with_capacity_df = result.to_pandas().merge(query(any_data, "FROM pv_arrays"))
    assert len(with_capacity_df)
    assert with_capacity_df.predicted_kw.between(0, with_capacity_df.capacity_kw).all()


def test_nowcast_outperforms_persistence_baseline(nowcasts, fleet):
    with_capacity_df = nowcasts.dropna().merge(
        query(fleet, "SELECT array_id, capacity_kw FROM pv_arrays")
    )
    model_nmae, persistence_nmae = (
        (
            (with_capacity_df[prediction_col] - with_capacity_df.actual_kw).abs()
            / with_capacity_df.capacity_kw
        ).mean()
        for prediction_col in ("predicted_kw", "last_kw")
    )
    assert model_nmae <= 0.32 * persistence_nmae


def test_nowcast_does_not_leak_future_data(spark, fleet, nowcasts, tmp_path):
    cutoff = datetime(2024, 4, 11, 12)
    data_dir = copy_with_replacements(
        fleet,
        tmp_path,
        power_readings=f"""SELECT * REPLACE (if(received_at < '{cutoff}', power_kw, 0) AS power_kw)
            FROM power_readings""",
        forecast_hours=f"""SELECT * REPLACE (
            if(issued_at < '{cutoff}', solarradiation, 0) AS solarradiation) FROM forecast_hours""",
    )
    perturbed_df = to_sorted_pandas(
        next_hour_power_nowcast(spark, data_dir), "array_id", "ts"
    )
    is_unchanged = np.isclose(
        perturbed_df.predicted_kw, nowcasts.predicted_kw, rtol=1e-4, atol=1e-4
    )
    assert is_unchanged[nowcasts.ts <= cutoff].all()
    assert not is_unchanged[nowcasts.ts > cutoff].all()


def test_estimates_panel_orientation_without_recorded_angles(spark, fleet, tmp_path):
    result_df = to_sorted_pandas(estimate_panel_orientation(spark, fleet), "array_id")
    expected_df = query(
        fleet,
        """SELECT array_id, count(*) AS hours FROM metered_hours
        WHERE power_kw > 0 AND power_kw <= capacity_kw AND solarradiation BETWEEN 200 AND 1500
            AND sunelevation > 0 AND sunazimuth IS NOT NULL
        GROUP BY array_id HAVING count(*) >= 48 ORDER BY array_id""",
    )
    assert result_df[["array_id", "hours"]].equals(expected_df)
    assert (
        (result_df.estimated_azimuth - result_df.azimuth_deg + 180) % 360 - 180
    ).abs().median() <= 8
    assert (result_df.estimated_tilt - result_df.tilt_deg).abs().median() <= 15

    mask_angles_sql = "SELECT * REPLACE (NULL::DOUBLE AS tilt_deg, 0::DOUBLE AS azimuth_deg) FROM pv_arrays"
    masked_result_df = estimate_panel_orientation(
        spark, copy_with_replacements(fleet, tmp_path, pv_arrays=mask_angles_sql)
    )
    estimate_cols = ["estimated_tilt", "estimated_azimuth"]
    assert np.allclose(
        to_sorted_pandas(masked_result_df, "array_id")[estimate_cols],
        result_df[estimate_cols],
    )


def test_angles_are_in_range_with_constant_sun_position(spark, fleet, tmp_path):
    constant_sun_sql = (
        "SELECT * REPLACE (0::DOUBLE AS sunazimuth, 90::DOUBLE AS sunelevation)"
    )
    data_dir = copy_with_replacements(
        fleet, tmp_path, history_hours=f"{constant_sun_sql} FROM history_hours"
    )
    result_df = to_sorted_pandas(
        estimate_panel_orientation(spark, data_dir), "array_id"
    )
    assert result_df.estimated_tilt.between(0, 90).all()
    assert result_df.estimated_azimuth.between(0, 360).all()
