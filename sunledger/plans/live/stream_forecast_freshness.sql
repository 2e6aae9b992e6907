WITH marked AS (
    SELECT *, if(issued_at - lag(issued_at) OVER issued <= INTERVAL 24 HOUR, 0, 1) AS opens
    FROM (SELECT DISTINCT location, issued_at FROM forecast_hours)
    WINDOW issued AS (PARTITION BY location ORDER BY issued_at)
), spells AS (
    SELECT location, min(issued_at) AS first_issued_at, max(issued_at) AS last_issued_at,
        count(*) AS issues
    FROM (SELECT *, sum(opens) OVER (PARTITION BY location ORDER BY issued_at) AS spell FROM marked)
    GROUP BY location, spell
)
SELECT *, epoch(lead(first_issued_at) OVER begun - last_issued_at) / 3600 - 24 AS stale_hours
FROM spells
WINDOW begun AS (PARTITION BY location ORDER BY first_issued_at)
