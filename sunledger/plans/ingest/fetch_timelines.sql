SELECT
    response_id, request_id, q.location, fetched_at, elapsed_ms, status,
    regexp_replace(body, '\bkey=[^&\s"''<\\]*', 'key=***', 'g') AS body,
    regexp_replace(error, 'key=[^&\s]*', 'key=***', 'g') AS error
FROM forecast_requests q JOIN forecast_responses USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY response_id DESC) = 1
