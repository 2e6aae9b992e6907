WITH ranges AS (
    SELECT *, requested_at::DATE AS request_day FROM request_ranges WHERE start_date <= end_date
), openings AS (
    SELECT DISTINCT location, request_day, start_date
    FROM ranges r
    WHERE NOT EXISTS (
        FROM ranges o
        WHERE (o.location, o.request_day) = (r.location, r.request_day)
            AND o.start_date < r.start_date AND o.end_date >= r.start_date)
)
SELECT
    o.location, o.request_day, o.start_date, max(r.end_date) AS end_date, count(*) AS requests,
    ((max(r.end_date) - o.start_date) * 0.0024)::DECIMAL(18, 4) AS cost,
    (sum(r.end_date - r.start_date) * 0.0024 - cost)::DECIMAL(18, 4) AS saved
FROM ranges r
ASOF JOIN openings o
    ON r.location = o.location AND r.request_day = o.request_day AND r.start_date >= o.start_date
GROUP BY o.location, o.request_day, o.start_date
