WITH sides AS (
    SELECT list_transform(
        [string_split(h.preciptype, ','), f.preciptype],
        lambda items: list_distinct(list_transform(items, lambda item: nullif(lower(trim(item,
            ' ')), '')))
    ) AS lists
    FROM current_history h JOIN day_ahead_rows f USING (location, ts)
), named AS (
    SELECT list_transform(lists, lambda items: CASE
        WHEN 'rain' IN items AND 'snow' IN items THEN 'mixed'
        WHEN 'rain' IN items THEN 'rain'
        WHEN 'snow' IN items THEN 'snow'
        WHEN len(items) > 0 THEN 'other'
        ELSE 'none'
    END) AS kinds
    FROM sides
)
SELECT *, hours / sum(hours) OVER (PARTITION BY observed_type) AS share
FROM (SELECT kinds[1] AS observed_type, kinds[2] AS forecast_type,
    count(*) AS hours FROM named GROUP BY ALL)
