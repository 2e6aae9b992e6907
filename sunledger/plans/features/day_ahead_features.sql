SELECT
    location, ts, snapshot_id, issued_at, (epoch_us(ts) - epoch_us(issued_at)) / 3.6e9
        AS lead_hours,
    temp, precip, snowdepth, windspeed, cloudcover, solarradiation, solarenergy, sunazimuth,
        sunelevation
FROM day_ahead_rows
