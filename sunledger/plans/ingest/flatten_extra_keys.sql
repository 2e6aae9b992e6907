WITH members AS (
    SELECT response_id, pos, unnest(json_keys(hour)) AS key_name, unnest(hour -> '$.*') AS value
    FROM good_hours
), typed AS (
    SELECT
        *,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(json_type(value))
        END AS kind
    FROM members
    WHERE key_name NOT IN ('datetime', 'temp', 'feelslike', 'humidity', 'dew', 'precip',
        'precipprob', 'snow', 'snowdepth', 'preciptype', 'windgust', 'windspeed', 'winddir',
        'visibility', 'cloudcover', 'solarradiation', 'solarenergy', 'uvindex', 'sunazimuth',
        'sunelevation', 'stations', 'source')
)
SELECT
    response_id, pos, key_name, kind AS json_type,
    if(kind = 'number', TRY_CAST(value::VARCHAR AS DOUBLE), NULL) AS value_num,
    if(kind IN ('string', 'boolean'), value ->> '$', NULL) AS value_text,
    if(kind IN ('array', 'object'), value::VARCHAR, NULL) AS value_json
FROM typed
