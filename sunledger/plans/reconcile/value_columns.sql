SELECT * EXCLUDE (row_id, export_id, loaded_at, name, datetime) FROM history_hours
