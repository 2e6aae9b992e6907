-- The typed hours of the good responses.
SELECT
    response_id, request_id, location, fetched_at, pos, hour,
    if(valid_date, TRY_CAST(date_text AS DATE), NULL) AS date,
    time,
    if(valid_date AND regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
        TRY_CAST(date_text || ' ' || time AS TIMESTAMP), NULL) AS ts,
    hour ->> 'datetime' AS datetime,
    TRY_CAST((hour -> 'temp')::VARCHAR AS DOUBLE) AS temp,
    TRY_CAST((hour -> 'feelslike')::VARCHAR AS DOUBLE) AS feelslike,
    TRY_CAST((hour -> 'humidity')::VARCHAR AS DOUBLE) AS humidity,
    TRY_CAST((hour -> 'dew')::VARCHAR AS DOUBLE) AS dew,
    TRY_CAST((hour -> 'precip')::VARCHAR AS DOUBLE) AS precip,
    TRY_CAST((hour -> 'precipprob')::VARCHAR AS DOUBLE) AS precipprob,
    TRY_CAST((hour -> 'snow')::VARCHAR AS DOUBLE) AS snow,
    TRY_CAST((hour -> 'snowdepth')::VARCHAR AS DOUBLE) AS snowdepth,
    if(json_type(hour, 'preciptype') = 'ARRAY',
        coalesce(array_to_string(hour ->> '$.preciptype[*]', ','), ''), NULL) AS preciptype,
    TRY_CAST((hour -> 'windgust')::VARCHAR AS DOUBLE) AS windgust,
    TRY_CAST((hour -> 'windspeed')::VARCHAR AS DOUBLE) AS windspeed,
    TRY_CAST((hour -> 'winddir')::VARCHAR AS DOUBLE) AS winddir,
    TRY_CAST((hour -> 'visibility')::VARCHAR AS DOUBLE) AS visibility,
    TRY_CAST((hour -> 'cloudcover')::VARCHAR AS DOUBLE) AS cloudcover,
    TRY_CAST((hour -> 'solarradiation')::VARCHAR AS DOUBLE) AS solarradiation,
    TRY_CAST((hour -> 'solarenergy')::VARCHAR AS DOUBLE) AS solarenergy,
    TRY_CAST((hour -> 'uvindex')::VARCHAR AS DOUBLE) AS uvindex,
    TRY_CAST((hour -> 'sunazimuth')::VARCHAR AS DOUBLE) AS sunazimuth,
    TRY_CAST((hour -> 'sunelevation')::VARCHAR AS DOUBLE) AS sunelevation,
    if(json_type(hour, 'stations') = 'ARRAY',
        coalesce(array_to_string(hour ->> '$.stations[*]', ','), ''), NULL) AS stations,
    hour ->> 'source' AS source
FROM (
    SELECT
        *,
        coalesce(hour ->> 'date', day_datetime) AS date_text,
        coalesce(hour ->> 'time', hour ->> 'datetime') AS time,
        regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AS valid_date
    FROM body_hours)
JOIN judged_responses USING (response_id)
WHERE outcome = 'ok'
