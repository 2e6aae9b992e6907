-- The weather columns of both hourly tables, with their types and numbers of values.
SELECT
    table_name, column_name, position::INTEGER AS position,
    CASE
        WHEN column_name = 'date' THEN 'date'
        WHEN (table_name, column_name) = ('history_hours', 'datetime') THEN 'timestamp_ntz'
        WHEN table_name = 'forecast_hours' AND column_name IN ('preciptype', 'stations')
            THEN 'array<string>'
        WHEN column_name IN ('name', 'time', 'datetime', 'preciptype', 'stations', 'source')
            THEN 'string'
        ELSE 'double'
    END AS data_type,
    count(filled) AS row_count,
    count(*) FILTER (filled) AS non_null
FROM (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) - 1 AS position
    FROM (VALUES
        ('history_hours', ['name', 'datetime', 'temp', 'feelslike', 'dew', 'humidity', 'precip',
            'precipprob', 'preciptype', 'snow', 'snowdepth', 'windgust', 'windspeed', 'winddir',
            'sealevelpressure', 'cloudcover', 'visibility', 'solarradiation', 'solarenergy',
            'uvindex', 'sunazimuth', 'sunelevation', 'stations', 'source']),
        ('forecast_hours', ['date', 'time', 'datetime', 'temp', 'feelslike', 'humidity', 'dew',
            'precip', 'precipprob', 'snow', 'snowdepth', 'preciptype', 'windgust', 'windspeed',
            'winddir', 'visibility', 'cloudcover', 'solarradiation', 'solarenergy', 'uvindex',
            'sunazimuth', 'sunelevation', 'stations', 'source'])
    ) AS layouts(table_name, names))
LEFT JOIN (
    SELECT 'history_hours' AS table_name, * FROM history_cells
    UNION ALL
    SELECT 'forecast_hours', * FROM forecast_cells) USING (table_name, column_name)
GROUP BY ALL
