SELECT
    location, column_name, h.position,
    if(f.position IS NULL, 'missing', 'shared') AS status,
    history_values,
    if(status = 'shared', coalesce(in_forecasts, 0), NULL) AS forecast_values
FROM (
    SELECT location, column_name, count(*) FILTER (filled) AS history_values
    FROM history_cells GROUP BY ALL)
LEFT JOIN (
    SELECT location, column_name, count(*) FILTER (filled) AS in_forecasts
    FROM forecast_cells GROUP BY ALL) USING (location, column_name)
JOIN (FROM weather_columns WHERE table_name = 'history_hours') h USING (column_name)
LEFT JOIN (FROM weather_columns WHERE table_name = 'forecast_hours') f USING (column_name)
WHERE h.position >= 2 AND location IS NOT NULL
