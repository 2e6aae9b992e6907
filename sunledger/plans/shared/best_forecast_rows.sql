-- For each location and hour, an observation if there is one, else the last row issued.
SELECT *
FROM forecast_rows
QUALIFY row_number() OVER (
    PARTITION BY location, ts
    ORDER BY coalesce(source = 'obs', false) DESC, issued_at DESC, snapshot_id DESC, pos DESC) = 1
