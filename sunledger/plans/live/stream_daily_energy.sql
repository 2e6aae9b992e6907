SELECT
    array_id, ts::DATE AS date, count(power_kw) AS hours, sum(power_kw) AS energy_kwh,
    max(power_kw) AS peak_kw, if(capacity_kw > 0, energy_kwh / capacity_kw, NULL) AS kwh_per_kw
FROM current_readings LEFT JOIN pv_arrays USING (array_id)
GROUP BY array_id, date, capacity_kw
