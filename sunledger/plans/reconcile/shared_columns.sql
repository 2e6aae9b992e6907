SELECT
    column_name, h.position, h.data_type AS history_type, h.non_null AS history_values,
    f.data_type AS forecast_type, f.non_null AS forecast_values
FROM weather_columns h JOIN weather_columns f USING (column_name)
WHERE h.table_name = 'history_hours' AND f.table_name = 'forecast_hours' AND h.position >= 2
