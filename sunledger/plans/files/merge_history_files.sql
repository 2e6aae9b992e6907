WITH incoming AS (
    SELECT *, datetime AS ts
    FROM csv_hours
    QUALIFY row_number() OVER (
        PARTITION BY location, datetime ORDER BY saved_at DESC, file_id DESC, pos DESC) = 1
)
SELECT
    location, ts,
    CASE WHEN row_id IS NULL THEN 'inserted' WHEN file_id IS NULL THEN 'kept' ELSE 'updated' END
        AS action,
    file_id,
    coalesce(line.temp, stored.temp) AS temp,
    coalesce(line.precip, stored.precip) AS precip,
    coalesce(line.snowdepth, stored.snowdepth) AS snowdepth,
    coalesce(line.windspeed, stored.windspeed) AS windspeed,
    coalesce(line.cloudcover, stored.cloudcover) AS cloudcover,
    coalesce(line.solarradiation, stored.solarradiation) AS solarradiation,
    coalesce(line.solarenergy, stored.solarenergy) AS solarenergy,
    coalesce(line.sunazimuth, stored.sunazimuth) AS sunazimuth,
    coalesce(line.sunelevation, stored.sunelevation) AS sunelevation
FROM current_history stored FULL JOIN incoming line USING (location, ts)
