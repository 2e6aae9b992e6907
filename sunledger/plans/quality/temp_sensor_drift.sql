SELECT
    location, ts::DATE AS date, if(difference > 0, 'warm', 'cold') AS side,
    count(*) AS hours, avg(difference) AS mean_offset
FROM (
    SELECT location, ts, round(temp - median(temp) OVER peers, 2) AS difference
    FROM current_history JOIN sites USING (location)
    WHERE temp IS NOT NULL AND district IS NOT NULL
    WINDOW peers AS (PARTITION BY district, ts)
    QUALIFY count(*) OVER peers >= 3)
WHERE abs(difference) > 4
GROUP BY ALL
HAVING count(*) >= 6
