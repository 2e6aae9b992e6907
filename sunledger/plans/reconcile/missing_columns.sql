SELECT * EXCLUDE (table_name)
FROM weather_columns
WHERE table_name = 'history_hours' AND position >= 2
    AND column_name NOT IN (SELECT column_name
        FROM weather_columns WHERE table_name = 'forecast_hours')
