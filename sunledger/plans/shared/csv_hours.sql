-- The typed records that have a valid time.
SELECT
    file_id, pos, location, saved_at,
    texts['name'] AS name,
    TRY_CAST(texts['datetime'] AS TIMESTAMP) AS datetime,
    numbers['temp'] AS temp,
    numbers['feelslike'] AS feelslike,
    numbers['dew'] AS dew,
    numbers['humidity'] AS humidity,
    numbers['precip'] AS precip,
    numbers['precipprob'] AS precipprob,
    texts['preciptype'] AS preciptype,
    numbers['snow'] AS snow,
    numbers['snowdepth'] AS snowdepth,
    numbers['windgust'] AS windgust,
    numbers['windspeed'] AS windspeed,
    numbers['winddir'] AS winddir,
    numbers['sealevelpressure'] AS sealevelpressure,
    numbers['cloudcover'] AS cloudcover,
    numbers['visibility'] AS visibility,
    numbers['solarradiation'] AS solarradiation,
    numbers['solarenergy'] AS solarenergy,
    numbers['uvindex'] AS uvindex,
    numbers['sunazimuth'] AS sunazimuth,
    numbers['sunelevation'] AS sunelevation,
    texts['stations'] AS stations,
    texts['source'] AS source
FROM (
    SELECT
        *,
        map(header, list_transform(cells, lambda cell: nullif(cell, ''))) AS texts,
        map(header, list_transform(cells, lambda cell: if(
            regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
            TRY_CAST(cell AS DOUBLE), NULL))) AS numbers
    FROM csv_records)
WHERE datetime IS NOT NULL
    AND regexp_full_match(texts['datetime'], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
