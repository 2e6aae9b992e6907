WITH asked AS (
    SELECT
        request_id,
        unnest(list_distinct(coalesce(elements,
            (SELECT list(element) FROM weather_elements)))) AS element
    FROM forecast_requests
), members AS (
    SELECT response_id, unnest(json_keys(hour)) AS element, unnest(json_type(hour, '$.*')) AS kind
    FROM good_hours
), delivered AS (
    SELECT response_id, element, count(*) FILTER (kind <> 'NULL') AS with_value
    FROM members
    GROUP BY ALL
)
SELECT
    element, count(*) AS responses, count(*) - count(with_value) AS responses_without,
    sum(hours)::BIGINT AS hours, coalesce(sum(with_value), 0)::BIGINT AS hours_with_value
FROM judged_responses
JOIN asked USING (request_id)
LEFT JOIN delivered USING (response_id, element)
WHERE outcome = 'ok'
GROUP BY element
