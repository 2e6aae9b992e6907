SELECT request_id, ts, location, row_id, temp, precip, snowdepth, windspeed, cloudcover,
    solarradiation, solarenergy, sunazimuth, sunelevation
FROM request_ranges JOIN current_history USING (location)
WHERE ts::DATE BETWEEN start_date AND end_date
