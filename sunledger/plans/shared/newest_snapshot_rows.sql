SELECT *
FROM forecast_rows
QUALIFY rank() OVER (PARTITION BY location ORDER BY issued_at DESC, snapshot_id DESC) = 1
