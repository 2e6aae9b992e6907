WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY date) AS step
    FROM (
        SELECT location, date, count(*) AS hours, avg(f.temp - h.temp) AS error
        FROM day_ahead_rows f JOIN current_history h USING (location, ts)
        WHERE f.temp - h.temp IS NOT NULL
        GROUP BY ALL)
), tracked AS (
    SELECT DISTINCT location, 1::BIGINT AS step, 0::DOUBLE AS bias FROM days
    UNION ALL
    SELECT location, step + 1, bias + 0.2 * greatest(-5, least(5, error - bias))
    FROM tracked JOIN days USING (location, step)
)
SELECT d.location, date, hours, error, a.bias AS bias_before, b.bias AS bias_after
FROM days d
JOIN tracked a USING (location, step)
JOIN tracked b ON b.location = d.location AND b.step = d.step + 1
