SELECT
    location, date, count(*) OVER (PARTITION BY location, date) AS snapshots, snapshot_id,
    insolation_kwh_m2, lead(insolation_kwh_m2) OVER newest_first AS previous_kwh_m2
FROM (
    SELECT location, date, snapshot_id, issued_at, sum(solarradiation) / 1000 AS insolation_kwh_m2
    FROM forecast_rows
    GROUP BY ALL
    HAVING count(solarradiation) >= 23)
WINDOW newest_first AS (PARTITION BY location, date ORDER BY issued_at DESC, snapshot_id DESC)
QUALIFY row_number() OVER newest_first = 1
