-- Whether each weather column of each forecast row holds a value.
UNPIVOT (
    SELECT location, COLUMNS(* EXCLUDE (snapshot_id, location, issued_at, pos)) IS NOT NULL
    FROM forecast_hours)
ON COLUMNS(* EXCLUDE (location)) INTO NAME column_name VALUE filled
