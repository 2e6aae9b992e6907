SELECT
    lead_days, band, count(*) AS pairs, avg(p) AS mean_probability, avg(outcome) AS observed_share,
    avg(pow(p - outcome, 2)) AS brier
FROM (
    SELECT
        lead_days, least(floor(f.precipprob / 10) * 10, 90)::INTEGER AS band,
        f.precipprob / 100 AS p, if(h.precip > 0, 1, 0) AS outcome
    FROM forecast_rows f JOIN current_history h USING (location, ts)
    WHERE f.source = 'fcst' AND f.precipprob BETWEEN 0 AND 100 AND h.precip IS NOT NULL)
GROUP BY ALL
