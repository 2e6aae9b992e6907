WITH wet AS (
    SELECT *, if(ts - lag(ts) OVER (PARTITION BY location ORDER BY ts) <= INTERVAL 3 HOUR, 0,
        1) AS opens
    FROM current_history
    WHERE precip > 0
)
SELECT
    location, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS wet_hours,
    sum(precip) AS precip_total, max(precip) AS precip_peak,
    nullif(array_to_string(list_sort(list_distinct(list_transform(
        string_split(string_agg(preciptype, ','), ','),
        lambda item: nullif(lower(trim(item, ' ')), '')))), ','), '') AS types
FROM (SELECT *, sum(opens) OVER (PARTITION BY location ORDER BY ts) AS episode FROM wet)
GROUP BY location, episode
