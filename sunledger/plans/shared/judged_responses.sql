SELECT *, if(outcome = 'ok', listed_hours, 0) AS hours
FROM (
    SELECT
        * EXCLUDE (body, document),
        CASE
            WHEN error IS NOT NULL THEN 'transport_error'
            WHEN status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN json_type(document, 'days') IS DISTINCT FROM 'ARRAY'
                OR lacks_hours OR lacks_datetime THEN 'malformed'
            WHEN listed_hours IS NULL THEN 'empty'
            ELSE 'ok'
        END AS outcome
    FROM parsed_responses
    LEFT JOIN (
        SELECT response_id, bool_or(json_type(day, 'hours') IS DISTINCT FROM 'ARRAY') AS lacks_hours
        FROM body_days GROUP BY ALL) USING (response_id)
    LEFT JOIN (
        SELECT
            response_id, count(*) AS listed_hours,
            bool_or(day_datetime IS NULL OR (hour ->> 'datetime') IS NULL) AS lacks_datetime
        FROM body_hours GROUP BY ALL) USING (response_id))
