SELECT
    request_id, q.location,
    count(response_id) OVER (PARTITION BY request_id) AS attempts,
    coalesce(outcome, 'unanswered') AS outcome, status, coalesce(hours, 0) AS hours,
    regexp_replace(error, 'key=[^&\s]*', 'key=***', 'g') AS message
FROM forecast_requests q LEFT JOIN judged_responses USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY response_id DESC) = 1
