WITH kinds AS (
    SELECT
        bifacial,
        CASE WHEN snowdepth <= 0 THEN 'bare' WHEN snowdepth < 2 THEN 'thin' ELSE 'deep' END
            AS ground,
        count(*) AS hours, count(DISTINCT array_id) AS arrays,
        sum(target) / sum(solarradiation / 1000) AS performance
    FROM metered_hours
    WHERE power_kw > 0 AND solarradiation BETWEEN 200 AND 1500
        AND snowdepth IS NOT NULL AND bifacial IS NOT NULL
    GROUP BY ALL
)
SELECT k.*, k.performance / bare.performance AS ratio_to_bare
FROM kinds k LEFT JOIN kinds bare ON bare.bifacial = k.bifacial AND bare.ground = 'bare'
