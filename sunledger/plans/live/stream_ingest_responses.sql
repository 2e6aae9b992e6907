SELECT response_id, pos, location, fetched_at, ts, source, temp, precip, snowdepth, windspeed,
    cloudcover, solarradiation, solarenergy, sunazimuth, sunelevation
FROM good_hours
