WITH hours AS (
    SELECT 'history' AS origin, * EXCLUDE (stations) REPLACE (string_split(preciptype,
        ',') AS preciptype)
    FROM current_history
    UNION ALL BY NAME
    SELECT 'forecast' AS origin, *
    FROM best_forecast_rows ANTI JOIN current_history USING (location, ts)
)
SELECT
    location, ts, origin,
    nullif(array_to_string(list_sort(list_distinct(
        list_transform(preciptype, lambda item: nullif(lower(trim(item, ' ')), '')))), ','), '')
        AS preciptype,
    temp, precip, snowdepth, windspeed, cloudcover, solarradiation, solarenergy, sunazimuth,
        sunelevation
FROM hours
