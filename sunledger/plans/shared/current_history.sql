-- The row loaded last for each location and hour.
SELECT name AS location, datetime AS ts, * EXCLUDE (name, datetime)
FROM history_hours
WHERE name IS NOT NULL AND datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, datetime ORDER BY row_id DESC) = 1
