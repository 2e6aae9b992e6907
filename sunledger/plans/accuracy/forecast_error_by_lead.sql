SELECT
    location, lead_days, element, count(*) AS pairs, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM (
    SELECT
        location, lead_days, f.temp - h.temp AS temp, f.windspeed - h.windspeed AS windspeed,
        f.cloudcover - h.cloudcover AS cloudcover,
        f.solarradiation - h.solarradiation AS solarradiation
    FROM forecast_rows f JOIN current_history h USING (location, ts)
    WHERE f.source = 'fcst')
UNPIVOT (error FOR element IN (temp, windspeed, cloudcover, solarradiation))
GROUP BY ALL
