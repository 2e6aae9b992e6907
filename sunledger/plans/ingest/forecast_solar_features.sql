SELECT location, pos, response_id, ts, source, temp, precip, snowdepth, windspeed, cloudcover,
    solarradiation, solarenergy, sunazimuth, sunelevation
FROM good_hours
QUALIFY rank() OVER (PARTITION BY location ORDER BY fetched_at DESC, response_id DESC) = 1
