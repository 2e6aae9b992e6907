WITH served AS (
    SELECT *, coalesce(elements, ['datetime', 'temp', 'feelslike', 'humidity', 'dew', 'precip',
        'precipprob', 'snow', 'snowdepth', 'preciptype', 'windgust', 'windspeed', 'winddir',
        'visibility', 'cloudcover', 'solarradiation', 'solarenergy', 'uvindex', 'sunazimuth',
        'sunelevation', 'stations', 'source']) AS asked
    FROM request_ranges
    JOIN (SELECT DISTINCT location, issued_at, snapshot_id FROM forecast_hours) USING (location)
    WHERE issued_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY issued_at DESC,
        snapshot_id DESC) = 1
)
SELECT
    request_id, pos, snapshot_id, date, time,
    if('datetime' IN asked, datetime, NULL) AS datetime,
    if('temp' IN asked, temp, NULL) AS temp,
    if('feelslike' IN asked, feelslike, NULL) AS feelslike,
    if('humidity' IN asked, humidity, NULL) AS humidity,
    if('dew' IN asked, dew, NULL) AS dew,
    if('precip' IN asked, precip, NULL) AS precip,
    if('precipprob' IN asked, precipprob, NULL) AS precipprob,
    if('snow' IN asked, snow, NULL) AS snow,
    if('snowdepth' IN asked, snowdepth, NULL) AS snowdepth,
    if('preciptype' IN asked, if(preciptype = [], '', array_to_string(preciptype, ',')),
        NULL) AS preciptype,
    if('windgust' IN asked, windgust, NULL) AS windgust,
    if('windspeed' IN asked, windspeed, NULL) AS windspeed,
    if('winddir' IN asked, winddir, NULL) AS winddir,
    if('visibility' IN asked, visibility, NULL) AS visibility,
    if('cloudcover' IN asked, cloudcover, NULL) AS cloudcover,
    if('solarradiation' IN asked, solarradiation, NULL) AS solarradiation,
    if('solarenergy' IN asked, solarenergy, NULL) AS solarenergy,
    if('uvindex' IN asked, uvindex, NULL) AS uvindex,
    if('sunazimuth' IN asked, sunazimuth, NULL) AS sunazimuth,
    if('sunelevation' IN asked, sunelevation, NULL) AS sunelevation,
    if('stations' IN asked, if(stations = [], '', array_to_string(stations, ',')),
        NULL) AS stations,
    if('source' IN asked, source, NULL) AS source
FROM served JOIN forecast_rows USING (location, issued_at, snapshot_id)
WHERE date BETWEEN start_date AND end_date
