SELECT row_id, element, name AS location, if(value < min_value, 'below', 'above') AS problem, value
FROM (
    UNPIVOT history_hours
    ON COLUMNS(* EXCLUDE (row_id, export_id, loaded_at, name, datetime, preciptype, stations,
        source))
    INTO NAME element VALUE value)
JOIN weather_elements USING (element)
WHERE kind = 'number' AND (value < min_value OR value > max_value)
UNION ALL
SELECT row_id, 'name', name, 'missing', NULL FROM history_hours WHERE name IS NULL
UNION ALL
SELECT row_id, 'datetime', name, 'missing', NULL FROM history_hours WHERE datetime IS NULL
