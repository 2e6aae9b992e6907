SELECT * FROM weather_columns
