WITH measured AS (
    SELECT side, element, value
    FROM (
        SELECT 'history' AS side, * EXCLUDE (preciptype, stations) FROM current_history
        UNION ALL BY NAME
        SELECT 'forecast' AS side, * FROM forecast_rows WHERE source = 'fcst')
    UNPIVOT (value FOR element IN (temp, precip, snowdepth, windspeed, cloudcover, solarradiation,
        solarenergy, sunazimuth, sunelevation))
), ranked AS (
    SELECT
        element, value,
        count(*) OVER (PARTITION BY element ORDER BY value) AS at_or_below,
        count(*) OVER (PARTITION BY element) AS total
    FROM measured
    WHERE side = 'history'
), deciles AS (
    SELECT element, list(edge) AS edges
    FROM (
        SELECT element, k, min(value) AS edge
        FROM (SELECT DISTINCT * FROM ranked), range(1, 10) AS tenths(k)
        WHERE 10 * at_or_below >= k * total
        GROUP BY ALL)
    GROUP BY element
), binned AS (
    SELECT
        element, len(list_filter(edges, lambda edge: edge < value)) AS bin,
        count(*) FILTER (side = 'history') AS in_history,
        count(*) FILTER (side = 'forecast') AS in_forecast
    FROM measured JOIN deciles USING (element)
    GROUP BY ALL
), totals AS (
    SELECT
        element,
        count(*) FILTER (side = 'history') AS history_count,
        count(*) FILTER (side = 'forecast') AS forecast_count,
        avg(value) FILTER (side = 'history') AS history_mean,
        avg(value) FILTER (side = 'forecast') AS forecast_mean
    FROM measured
    GROUP BY element
    HAVING history_count > 0 AND forecast_count > 0
), shares AS (
    SELECT
        *,
        (coalesce(in_history, 0) + 0.5) / (history_count + 5) AS h,
        (coalesce(in_forecast, 0) + 0.5) / (forecast_count + 5) AS f
    FROM (FROM totals, range(10) AS bins(bin)) LEFT JOIN binned USING (element, bin)
)
SELECT element, history_count, forecast_count, history_mean, forecast_mean,
    sum((f - h) * ln(f / h)) AS psi
FROM shares
GROUP BY ALL
