SELECT
    location, ts,
    max(solarradiation) OVER (series RANGE BETWEEN INTERVAL 1 HOUR PRECEDING
        AND INTERVAL 1 HOUR PRECEDING) AS radiation_1h,
    max(solarradiation) OVER (series RANGE BETWEEN INTERVAL 24 HOUR PRECEDING
        AND INTERVAL 24 HOUR PRECEDING) AS radiation_24h,
    avg(cloudcover) OVER (series RANGE BETWEEN INTERVAL 3 HOUR PRECEDING
        AND INTERVAL 1 HOUR PRECEDING) AS cloud_mean_3h,
    sum(precip) OVER (series RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
        AS precip_sum_24h,
    date_diff('hour', max(ts) FILTER (snow > 0) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING
        AND 1 PRECEDING), ts) AS hours_since_snow
FROM current_history
WINDOW series AS (PARTITION BY location ORDER BY ts)
