SELECT
    location, item::INTEGER AS item, h.ts AS history_ts, f.ts AS forecast_ts,
    h.temp AS history_temp, f.temp AS forecast_temp,
    h.solarradiation AS history_solarradiation, f.solarradiation AS forecast_solarradiation
FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY ts) - 1 AS item
    FROM current_history) h
FULL JOIN (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY pos) - 1 AS item
    FROM newest_snapshot_rows) f USING (location, item)
WHERE item < 24
