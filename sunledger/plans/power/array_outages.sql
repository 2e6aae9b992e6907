SELECT
    array_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS sunny_hours,
    sum(capacity_kw * solarradiation / 1000) AS lost_kwh
FROM (
    SELECT *, count(*) FILTER (power_kw > 0) OVER (PARTITION BY array_id ORDER BY ts)
        AS working_hours
    FROM metered_hours
    WHERE solarradiation BETWEEN 200 AND 1500)
WHERE power_kw <= 0
GROUP BY array_id, working_hours
HAVING count(*) >= 3
