SELECT
    min(request_id) AS request_id, r.location, start_date, end_date,
    count(DISTINCT request_id) AS requests, count(DISTINCT response_id) AS attempts
FROM request_ranges r
LEFT JOIN judged_responses USING (request_id)
WHERE start_date <= end_date
GROUP BY r.location, start_date, end_date, elements
HAVING count(*) FILTER (outcome IN ('ok', 'empty')) = 0
