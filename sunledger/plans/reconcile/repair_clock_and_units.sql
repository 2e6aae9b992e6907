WITH fits AS (
    SELECT seen.location, shift_hours::INTEGER AS shift_hours, count(*) AS pairs,
        avg(abs(seen.solarradiation - told.solarradiation)) AS radiation_gap,
        avg(abs(seen.temp - told.temp)) AS as_is,
        avg(abs(seen.temp * 9 / 5 + 32 - told.temp)) AS converted
    FROM (
        SELECT location, temp, solarradiation, shift_hours, ts + to_hours(shift_hours) AS ts
        FROM current_history, range(-12, 13) shifts(shift_hours)) seen
    JOIN (
        FROM forecast_rows
        QUALIFY row_number() OVER (
            PARTITION BY location, ts ORDER BY issued_at DESC, snapshot_id DESC, pos DESC) = 1) told
        USING (location, ts)
    WHERE seen.temp + seen.solarradiation + told.temp + told.solarradiation IS NOT NULL
    GROUP BY ALL
    HAVING pairs >= 24
)
SELECT location, shift_hours, pairs, radiation_gap,
    if(as_is - converted >= 1e-6, 'C', 'F') AS unit, least(as_is, converted) AS temp_gap
FROM (FROM fits QUALIFY radiation_gap - min(radiation_gap) OVER (PARTITION BY location) < 1e-6)
QUALIFY row_number() OVER (PARTITION BY location ORDER BY abs(shift_hours), shift_hours) = 1
