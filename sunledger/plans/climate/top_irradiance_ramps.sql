SELECT
    location, (row_number() OVER (PARTITION BY location ORDER BY abs(change) DESC,
        ts))::INTEGER AS rank,
    ts, radiation_before, radiation_after, change
FROM (
    SELECT
        b.location, b.ts, a.solarradiation AS radiation_before, b.solarradiation AS radiation_after,
        radiation_after - radiation_before AS change
    FROM current_history a
    JOIN current_history b ON b.location = a.location AND b.ts = a.ts + INTERVAL 1 HOUR)
WHERE radiation_before BETWEEN 0 AND 1500 AND radiation_after BETWEEN 0 AND 1500 AND change <> 0
QUALIFY rank <= 5
