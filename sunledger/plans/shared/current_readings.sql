SELECT *
FROM power_readings
QUALIFY row_number() OVER (PARTITION BY array_id, ts ORDER BY reading_id DESC) = 1
