-- The examples that output models learn from.
SELECT array_id, ts, location, target, temp, precip, snowdepth, windspeed, cloudcover,
    solarradiation, solarenergy, sunazimuth, sunelevation
FROM metered_hours
WHERE sunelevation > 0
    AND COLUMNS(['temp', 'precip', 'snowdepth', 'windspeed', 'cloudcover', 'solarradiation',
        'solarenergy', 'sunazimuth', 'sunelevation']) IS NOT NULL
