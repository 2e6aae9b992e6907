SELECT
    array_id, ts, sin(a) AS azimuth_sin, cos(a) AS azimuth_cos,
    CASE
        WHEN e + a + t + b IS NULL THEN NULL
        WHEN e > 0 THEN greatest(sin(e) * cos(t) + cos(e) * sin(t) * cos(a - b), 0)
        ELSE 0
    END AS incidence
FROM (
    SELECT
        array_id, ts, radians(sunelevation) AS e, radians(sunazimuth) AS a,
        radians(tilt_deg) AS t, radians(azimuth_deg) AS b
    FROM current_readings JOIN pv_arrays USING (array_id) JOIN current_history USING (location, ts))
