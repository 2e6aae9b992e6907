SELECT *, power_kw / capacity_kw AS target
FROM current_readings
JOIN pv_arrays USING (array_id)
JOIN current_history USING (location, ts)
WHERE capacity_kw > 0 AND power_kw IS NOT NULL
