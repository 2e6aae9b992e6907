WITH kept AS (
    SELECT location, ts, issued_at, solarradiation
    FROM forecast_rows
    QUALIFY row_number() OVER (PARTITION BY location, ts, issued_at ORDER BY snapshot_id DESC,
        pos DESC) = 1
), changes AS (
    SELECT *, row_number() OVER issued AS issue, count(*) OVER (PARTITION BY location, ts) AS total
    FROM kept
    WINDOW issued AS (PARTITION BY location, ts ORDER BY issued_at)
    QUALIFY issue = 1 OR solarradiation IS DISTINCT FROM lag(solarradiation) OVER issued
)
SELECT
    location, ts, (row_number() OVER issued)::INTEGER AS version, solarradiation,
    issued_at AS valid_from, lead(issued_at) OVER issued AS valid_to,
    coalesce(lead(issue) OVER issued, total + 1) - issue AS issues
FROM changes
WINDOW issued AS (PARTITION BY location, ts ORDER BY issued_at)
