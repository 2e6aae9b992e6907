SELECT
    location, (row_number() OVER (PARTITION BY location ORDER BY pos) - 1)::INTEGER AS item,
    * EXCLUDE (snapshot_id, location, issued_at, pos, ts, lead_days) REPLACE (
        if(preciptype = [], '', array_to_string(preciptype, ',')) AS preciptype,
        if(stations = [], '', array_to_string(stations, ',')) AS stations)
FROM newest_snapshot_rows
