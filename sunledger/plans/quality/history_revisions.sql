SELECT
    row_id, element, lag(row_id) OVER loads AS previous_row_id, name AS location, datetime AS ts,
    lag(value) OVER loads AS old_value, value AS new_value
FROM history_hours
UNPIVOT INCLUDE NULLS (value FOR element IN (temp, precip, snowdepth, windspeed, cloudcover,
    solarradiation, solarenergy, sunazimuth, sunelevation))
WHERE name IS NOT NULL AND datetime IS NOT NULL
WINDOW loads AS (PARTITION BY name, datetime, element ORDER BY row_id)
QUALIFY export_id <> lag(export_id) OVER loads AND new_value IS DISTINCT FROM old_value
