SELECT
    file_id, pos, location,
    if(regexp_full_match(record ->> 'date', '\d{4}-\d\d-\d\d'),
        TRY_CAST(record ->> 'date' AS DATE), NULL) AS date,
    record ->> 'time' AS time,
    record ->> 'datetime' AS datetime,
    TRY_CAST((record -> 'temp')::VARCHAR AS DOUBLE) AS temp,
    TRY_CAST((record -> 'feelslike')::VARCHAR AS DOUBLE) AS feelslike,
    TRY_CAST((record -> 'humidity')::VARCHAR AS DOUBLE) AS humidity,
    TRY_CAST((record -> 'dew')::VARCHAR AS DOUBLE) AS dew,
    TRY_CAST((record -> 'precip')::VARCHAR AS DOUBLE) AS precip,
    TRY_CAST((record -> 'precipprob')::VARCHAR AS DOUBLE) AS precipprob,
    TRY_CAST((record -> 'snow')::VARCHAR AS DOUBLE) AS snow,
    TRY_CAST((record -> 'snowdepth')::VARCHAR AS DOUBLE) AS snowdepth,
    if(json_type(record, 'preciptype') = 'ARRAY',
        coalesce(array_to_string(record ->> '$.preciptype[*]', ','), ''), NULL) AS preciptype,
    TRY_CAST((record -> 'windgust')::VARCHAR AS DOUBLE) AS windgust,
    TRY_CAST((record -> 'windspeed')::VARCHAR AS DOUBLE) AS windspeed,
    TRY_CAST((record -> 'winddir')::VARCHAR AS DOUBLE) AS winddir,
    TRY_CAST((record -> 'visibility')::VARCHAR AS DOUBLE) AS visibility,
    TRY_CAST((record -> 'cloudcover')::VARCHAR AS DOUBLE) AS cloudcover,
    TRY_CAST((record -> 'solarradiation')::VARCHAR AS DOUBLE) AS solarradiation,
    TRY_CAST((record -> 'solarenergy')::VARCHAR AS DOUBLE) AS solarenergy,
    TRY_CAST((record -> 'uvindex')::VARCHAR AS DOUBLE) AS uvindex,
    TRY_CAST((record -> 'sunazimuth')::VARCHAR AS DOUBLE) AS sunazimuth,
    TRY_CAST((record -> 'sunelevation')::VARCHAR AS DOUBLE) AS sunelevation,
    if(json_type(record, 'stations') = 'ARRAY',
        coalesce(array_to_string(record ->> '$.stations[*]', ','), ''), NULL) AS stations,
    record ->> 'source' AS source
FROM json_records
