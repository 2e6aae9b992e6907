SELECT
    response_id, day_pos::INTEGER AS day_pos,
    if(regexp_full_match(day ->> 'datetime', '\d{4}-\d\d-\d\d'),
        TRY_CAST(day ->> 'datetime' AS DATE), NULL) AS date,
    if(json_type(day, 'hours') = 'ARRAY'
            AND list_has_all(['OBJECT', 'NULL'], json_type(day, '$.hours[*]')),
        json_array_length(day, 'hours'), NULL)::INTEGER AS hours
FROM body_days
QUALIFY bool_and(coalesce(json_type(day), 'NULL') IN ('OBJECT',
    'NULL')) OVER (PARTITION BY response_id)
