SELECT
    *,
    (billed_days * 0.0024)::DECIMAL(18, 4) AS cost,
    sum(cost) OVER (PARTITION BY location ORDER BY month)::DECIMAL(18, 4) AS running_cost
FROM (
    SELECT
        location, date_trunc('month', requested_at)::DATE AS month, count(*) AS requests,
        sum(if(end_date > start_date, end_date - start_date, 0))::BIGINT AS billed_days
    FROM request_ranges
    GROUP BY ALL)
