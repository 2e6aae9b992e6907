WITH zoned AS (
    SELECT row_id, export_id, h.name AS location, datetime AS local_ts, timezone
    FROM history_hours h
    LEFT JOIN (FROM sites WHERE timezone IN (SELECT name FROM pg_timezone_names())) s
        ON s.location = h.name
    WHERE h.name IS NOT NULL AND datetime IS NOT NULL
), instants AS (
    -- The instants around a first guess at which the zone's clock shows the local time.
    SELECT timezone, local_ts, min(utc) AS earlier, max(utc) AS later
    FROM (
        SELECT *, timezone('UTC', timezone(timezone, local_ts)) + INTERVAL (30 * step) MINUTE AS utc
        FROM (SELECT DISTINCT timezone, local_ts FROM zoned), range(-4, 5) AS steps(step))
    WHERE timezone(timezone, timezone('UTC', utc)) = local_ts
    GROUP BY ALL
)
SELECT
    row_id, location, local_ts,
    CASE
        WHEN timezone IS NULL THEN 'no_zone'
        WHEN earlier IS NULL THEN 'skipped'
        WHEN earlier < later THEN 'repeated'
        ELSE 'ok'
    END AS status,
    if(row_id = min(row_id) OVER (PARTITION BY location, local_ts, export_id), earlier,
        later) AS utc_ts
FROM zoned LEFT JOIN instants USING (timezone, local_ts)
