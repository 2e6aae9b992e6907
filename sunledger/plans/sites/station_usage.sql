WITH lists AS (
    SELECT location, ts, list_distinct(list_filter(
        list_transform(string_split(stations, ','), lambda item: trim(item, ' ')),
        lambda item: item <> '')) AS listed
    FROM current_history
)
SELECT
    station, count(*) AS hours, count(*) FILTER (len(listed) = 1) AS sole_hours,
    count(DISTINCT location) AS locations, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, unnest(listed) AS station FROM lists)
GROUP BY station
