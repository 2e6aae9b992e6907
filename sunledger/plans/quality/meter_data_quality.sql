SELECT *
FROM (
    SELECT
        array_id, count(*) AS hours,
        date_diff('hour', min(ts), max(ts)) + 1 - count(*) AS missing_hours,
        count(*) - count(power_kw) AS empty_hours,
        count(*) FILTER (capacity_kw > 0 AND power_kw > capacity_kw) AS spike_hours
    FROM current_readings LEFT JOIN pv_arrays USING (array_id)
    GROUP BY array_id)
JOIN (
    SELECT
        array_id, count(*) - count(DISTINCT reading_id) AS copies,
        count(DISTINCT reading_id) - count(DISTINCT ts) AS corrections,
        count(DISTINCT reading_id) FILTER (received_at > ts + INTERVAL 24 HOUR) AS late_readings
    FROM power_readings
    GROUP BY array_id) USING (array_id)
