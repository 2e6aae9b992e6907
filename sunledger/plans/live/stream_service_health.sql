SELECT
    date_trunc('hour', fetched_at) - to_hours(back) AS window_start, count(*) AS calls,
    count(error) AS transport_errors,
    count(*) FILTER (error IS NULL AND status BETWEEN 400 AND 599) AS http_errors,
    count(*) FILTER (error IS NULL AND status = 429) AS throttled,
    avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * EXCLUDE (body) FROM forecast_responses), range(6) AS steps(back)
GROUP BY ALL
