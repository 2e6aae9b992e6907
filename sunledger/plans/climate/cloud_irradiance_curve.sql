WITH bands AS (
    SELECT
        (floor(sunelevation / 10) * 10)::INTEGER AS elevation_band,
        least(floor(cloudcover / 10) * 10, 90)::INTEGER AS cloud_band,
        count(*) AS hours, avg(solarradiation) AS mean_radiation
    FROM current_history
    WHERE sunelevation > 0 AND cloudcover BETWEEN 0 AND 100 AND solarradiation BETWEEN 0 AND 1500
    GROUP BY ALL
)
SELECT b.*, b.mean_radiation / nullif(clear.mean_radiation, 0) AS ratio_to_clear
FROM bands b
LEFT JOIN bands clear ON clear.elevation_band = b.elevation_band AND clear.cloud_band = 0
