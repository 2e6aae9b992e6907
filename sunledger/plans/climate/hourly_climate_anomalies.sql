SELECT
    location, ts,
    avg(temp) OVER peers AS temp_normal,
    if(count(temp) OVER peers >= 5 AND count(DISTINCT temp) OVER peers > 1,
        (temp - temp_normal) / stddev_samp(temp) OVER peers, NULL) AS temp_z,
    avg(solarradiation) OVER peers AS radiation_normal,
    if(count(solarradiation) OVER peers >= 5 AND count(DISTINCT solarradiation) OVER peers > 1,
        (solarradiation - radiation_normal) / stddev_samp(solarradiation) OVER peers,
            NULL) AS radiation_z
FROM current_history
WINDOW peers AS (PARTITION BY location, month(ts), hour(ts))
