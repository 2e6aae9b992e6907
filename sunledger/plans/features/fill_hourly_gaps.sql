WITH calendar AS (
    SELECT location, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM current_history
    GROUP BY location
), known AS (
    SELECT location, ts, element, value
    FROM current_history UNPIVOT (value FOR element IN (temp, cloudcover, solarradiation))
), completed AS (
    SELECT
        c.location, c.ts, c.element,
        a.ts < c.ts AND b.ts - a.ts <= INTERVAL 6 HOUR AS bridged,
        CASE
            WHEN a.ts = c.ts THEN a.value
            WHEN bridged THEN a.value + (b.value - a.value) * epoch(c.ts - a.ts) / epoch(b.ts -
                a.ts)
        END AS value
    FROM (SELECT *, unnest(['temp', 'cloudcover', 'solarradiation']) AS element FROM calendar) c
    ASOF LEFT JOIN known a ON a.location = c.location AND a.element = c.element AND a.ts <= c.ts
    ASOF LEFT JOIN known b ON b.location = c.location AND b.element = c.element AND b.ts >= c.ts
)
SELECT
    location, ts, count(row_id) > 0 AS in_history,
    max(value) FILTER (element = 'temp') AS temp,
    max(value) FILTER (element = 'cloudcover') AS cloudcover,
    max(value) FILTER (element = 'solarradiation') AS solarradiation,
    (count(*) FILTER (bridged))::INTEGER AS filled
FROM completed LEFT JOIN current_history USING (location, ts)
GROUP BY location, ts
