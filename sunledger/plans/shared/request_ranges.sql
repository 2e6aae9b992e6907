SELECT
    request_id, location, requested_at, elements,
    coalesce(r.start_date, requested_at::DATE) AS start_date,
    coalesce(r.end_date, coalesce(r.start_date, requested_at::DATE) + horizon_days) AS end_date
FROM forecast_requests r
