SELECT request_id, pos, q.location, date, time, datetime, temp, feelslike, humidity, dew, precip,
    precipprob, snow, snowdepth, preciptype, windgust, windspeed, winddir, visibility, cloudcover,
    solarradiation, solarenergy, uvindex, sunazimuth, sunelevation, stations, source
FROM good_hours JOIN forecast_requests q USING (request_id)
WHERE response_id IN (SELECT max(response_id) FROM forecast_responses GROUP BY request_id)
