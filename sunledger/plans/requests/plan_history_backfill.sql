WITH stored AS (
    SELECT location, ts::DATE AS date, count(*) AS hours
    FROM current_history SEMI JOIN sites USING (location)
    GROUP BY ALL
), calendar AS (
    SELECT location, unnest(generate_series(min(date), DATE '2024-04-14',
        INTERVAL 1 DAY))::DATE AS date
    FROM stored
    GROUP BY location
), incomplete AS (
    SELECT *, date - (row_number() OVER (PARTITION BY location ORDER BY date))::INTEGER AS run
    FROM calendar LEFT JOIN stored USING (location, date)
    WHERE coalesce(hours, 0) < 23
)
SELECT
    location, min(date) AS start_date, max(date) AS end_date,
    coalesce(sum(hours), 0)::BIGINT AS stored_hours,
    ((end_date - start_date) * 0.0024)::DECIMAL(18, 4) AS cost
FROM incomplete
GROUP BY location, run
