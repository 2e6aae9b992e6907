SELECT
    level, place, date_trunc('month', ts)::DATE AS month, count(*) AS hours,
    count(DISTINCT location) AS locations, avg(solarradiation) * 24 / 1000 AS daily_kwh_m2,
    max(solarradiation) AS peak_radiation
FROM (
    SELECT
        location, ts, solarradiation,
        unnest(['location', 'district', 'fleet']) AS level,
        unnest([location, coalesce(district, 'unknown'), 'all']) AS place
    FROM current_history LEFT JOIN sites USING (location)
    WHERE solarradiation IS NOT NULL)
GROUP BY ALL
