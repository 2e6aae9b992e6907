SELECT
    snapshot_id, pos, location, ts, row_id, f.solarradiation AS forecast_radiation,
    h.solarradiation AS observed_radiation, forecast_radiation - observed_radiation AS error
FROM forecast_rows f JOIN current_history h USING (location, ts)
WHERE f.source = 'fcst' AND lead_days = 1
