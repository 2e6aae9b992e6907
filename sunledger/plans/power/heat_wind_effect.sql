WITH bands AS (
    SELECT
        (floor(temp / 10) * 10)::INTEGER AS temp_band,
        CASE WHEN windspeed < 5 THEN 'calm' WHEN windspeed < 10 THEN 'breezy' ELSE 'windy' END
            AS wind,
        count(*) AS hours, sum(target) / sum(solarradiation / 1000) AS performance
    FROM metered_hours
    WHERE power_kw > 0 AND solarradiation BETWEEN 200 AND 1500 AND temp + windspeed IS NOT NULL
    GROUP BY ALL
)
SELECT b.*, b.performance / calm.performance AS ratio_to_calm
FROM bands b LEFT JOIN bands calm ON calm.temp_band = b.temp_band AND calm.wind = 'calm'
