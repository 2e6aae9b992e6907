SELECT
    location, date,
    (row_number() OVER (PARTITION BY location, date ORDER BY pos) - 1)::INTEGER AS pos,
    ts, temp, precip, snowdepth, windspeed, cloudcover,
    solarradiation, solarenergy, sunazimuth, sunelevation
FROM (
    SELECT * FROM good_hours SEMI JOIN sites USING (location)
    WHERE date BETWEEN (SELECT min(requested_at)::DATE FROM forecast_requests)
        AND (SELECT max(requested_at)::DATE + 14 FROM forecast_requests)
    QUALIFY rank() OVER (
        PARTITION BY location, date ORDER BY fetched_at DESC, response_id DESC) = 1)
