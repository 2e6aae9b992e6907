WITH calls AS (
    SELECT min(request_id) AS request_id, location, start_date, end_date,
        ((end_date - start_date) * 0.0024)::DECIMAL(18, 4) AS cost
    FROM request_ranges
    WHERE start_date <= end_date
    GROUP BY location, start_date, end_date, elements
),
served AS (
    SELECT location, sum(round(capacity_kw::VARCHAR::DECIMAL(30, 12) * 1000)) AS watts
    FROM pv_arrays
    WHERE capacity_kw > 0
    GROUP BY location
),
queue AS (
    SELECT calls.*, coalesce(watts, 0)::BIGINT AS served_watts,
        sum(cost) OVER (ORDER BY
            cost > 0, coalesce(watts, 0)::DOUBLE / nullif(end_date - start_date, 0) DESC, request_id
        )::DECIMAL(18, 4) AS running_cost,
        if(2 * running_cost <= sum(cost) OVER (), 'fetched', 'deferred') AS decision
    FROM calls LEFT JOIN served USING (location)
)
SELECT queue.*, response_id, status
FROM queue
LEFT JOIN (
    FROM forecast_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY response_id DESC) = 1) answer
    ON answer.request_id = queue.request_id AND decision = 'fetched'
