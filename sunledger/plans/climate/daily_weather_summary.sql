SELECT
    location, ts::DATE AS date, count(*) AS hours,
        count(*) FILTER (sunelevation > 0) AS daylight_hours,
    min(temp) AS temp_min, max(temp) AS temp_max, avg(temp) AS temp_mean,
    sum(precip) AS precip_total, sum(solarradiation) / 1000 AS insolation_kwh_m2,
    avg(windspeed * sin(radians(winddir))) FILTER (winddir BETWEEN 0 AND 360) AS wind_east,
    avg(windspeed * cos(radians(winddir))) FILTER (winddir BETWEEN 0 AND 360) AS wind_north
FROM current_history
GROUP BY ALL
