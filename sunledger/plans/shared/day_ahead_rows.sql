-- For each location and hour, the last row issued before the date began.
SELECT *
FROM forecast_rows
WHERE issued_at < date::TIMESTAMP
QUALIFY row_number() OVER (
    PARTITION BY location, ts ORDER BY issued_at DESC, snapshot_id DESC, pos DESC) = 1
