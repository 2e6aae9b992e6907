WITH mentions AS (
    SELECT 'history_hours' AS table_name, name AS location, count(*) AS row_count
    FROM history_hours WHERE name IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'forecast_requests', location, count(*) FROM forecast_requests GROUP BY ALL
)
SELECT m.*, count(s.location) AS candidates, if(candidates = 1, min(s.location), NULL) AS site
FROM (FROM mentions ANTI JOIN sites USING (location)) m
LEFT JOIN sites s
    ON regexp_replace(lower(s.location), '\s', '', 'g')
        = regexp_replace(lower(m.location), '\s', '', 'g')
GROUP BY m.table_name, m.location, m.row_count
