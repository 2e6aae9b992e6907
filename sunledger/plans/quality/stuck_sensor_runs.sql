SELECT location, element, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hours, value
FROM (
    SELECT *, ts - to_hours(row_number() OVER (PARTITION BY location, element,
        value ORDER BY ts)) AS run
    FROM current_history UNPIVOT (value FOR element IN (temp, humidity, windspeed)))
GROUP BY location, element, value, run
HAVING count(*) >= 6
