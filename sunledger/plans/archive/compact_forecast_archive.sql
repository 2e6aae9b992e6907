SELECT
    location, issue_day, max(snapshot_id) FILTER (kept) AS snapshot_id,
    count(DISTINCT pos) FILTER (kept) AS rows_kept,
    count(DISTINCT snapshot_id) - 1 AS snapshots_dropped, count(*) - rows_kept AS rows_dropped
FROM (
    SELECT
        *, issued_at::DATE AS issue_day,
        rank() OVER (PARTITION BY location, issue_day ORDER BY issued_at DESC,
            snapshot_id DESC) = 1 AS kept
    FROM forecast_hours)
GROUP BY location, issue_day
