SELECT
    h.location, count(*) AS hours,
    avg(abs(f.solarradiation - h.solarradiation)) AS forecast_mae,
    avg(abs(p.solarradiation - h.solarradiation)) AS persistence_mae,
    1 - forecast_mae / nullif(persistence_mae, 0) AS skill
FROM current_history h
JOIN day_ahead_rows f USING (location, ts)
JOIN current_history p ON p.location = h.location AND p.ts = h.ts - INTERVAL 24 HOUR
WHERE h.sunelevation > 0 AND h.solarradiation + f.solarradiation + p.solarradiation IS NOT NULL
GROUP BY h.location
