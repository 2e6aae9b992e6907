-- Every hour of every body, good or not.
SELECT
    response_id, day_datetime, hour,
    (row_number() OVER (PARTITION BY response_id ORDER BY day_pos, hour_pos) - 1)::INTEGER AS pos
FROM (
    SELECT
        response_id, day_pos, day_datetime,
        generate_subscripts(hours, 1) AS hour_pos, unnest(hours) AS hour
    FROM (
        SELECT response_id, day_pos, day ->> 'datetime' AS day_datetime,
            day -> '$.hours[*]' AS hours
        FROM body_days))
