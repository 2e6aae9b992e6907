SELECT location, ts, snapshot_id, issued_at, source, temp, precip, snowdepth, windspeed, cloudcover,
    solarradiation, solarenergy, sunazimuth, sunelevation
FROM best_forecast_rows
