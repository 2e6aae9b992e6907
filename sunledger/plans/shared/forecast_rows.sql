-- Each archived row once, with its hour.
SELECT DISTINCT *, date + time::TIME AS ts, (date - issued_at::DATE)::INTEGER AS lead_days
FROM forecast_hours
