WITH ranked AS (
    SELECT
        array_id, ts, variable, value,
        rank() OVER (PARTITION BY variable ORDER BY value)
            + (count(*) OVER (PARTITION BY variable, value) - 1) / 2 AS mean_rank
    FROM (
        UNPIVOT (SELECT * FROM labelled_hours)
        ON COLUMNS(* EXCLUDE (array_id, ts, location)) INTO NAME variable VALUE value)
), variables AS (
    SELECT unnest(['target', 'temp', 'precip', 'snowdepth', 'windspeed', 'cloudcover',
        'solarradiation', 'solarenergy', 'sunazimuth', 'sunelevation']) AS name
), measured AS (
    SELECT
        a.variable AS variable_a, b.variable AS variable_b, count(*) AS examples,
        min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS varies,
        corr(a.value, b.value) AS pearson, corr(a.mean_rank, b.mean_rank) AS spearman
    FROM ranked a JOIN ranked b USING (array_id, ts)
    GROUP BY ALL
)
SELECT
    variable_a, variable_b, coalesce(examples, 0) AS examples,
    if(varies, pearson, NULL) AS pearson, if(varies, spearman, NULL) AS spearman
FROM (SELECT a.name AS variable_a, b.name AS variable_b FROM variables a
    JOIN variables b ON a.name < b.name)
LEFT JOIN measured USING (variable_a, variable_b)
