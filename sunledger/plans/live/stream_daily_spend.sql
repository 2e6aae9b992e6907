SELECT
    requested_at::DATE AS date, count(*) AS requests,
    (sum(if(end_date > start_date, end_date - start_date, 0)) * 0.0024)::DECIMAL(18, 4) AS cost
FROM request_ranges
GROUP BY ALL
