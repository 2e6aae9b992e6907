SELECT location, ts, row_id, temp, precip, snowdepth, windspeed, cloudcover, solarradiation,
    solarenergy, sunazimuth, sunelevation
FROM current_history
