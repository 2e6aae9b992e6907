SELECT
    location, ts, district, count(*) OVER peers AS site_count, temp,
    median(temp) OVER peers AS median_temp, round(temp - median_temp, 2) AS difference
FROM current_history JOIN sites USING (location)
WHERE temp IS NOT NULL AND district IS NOT NULL
WINDOW peers AS (PARTITION BY district, ts)
QUALIFY site_count >= 3 AND abs(difference) > 10
