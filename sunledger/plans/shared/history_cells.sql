-- Whether each weather column of each history row holds a value.
UNPIVOT (
    SELECT name AS location, COLUMNS(* EXCLUDE (row_id, export_id, loaded_at)) IS NOT NULL
    FROM history_hours)
ON COLUMNS(* EXCLUDE (location)) INTO NAME column_name VALUE filled
