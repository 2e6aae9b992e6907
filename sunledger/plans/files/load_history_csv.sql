SELECT * EXCLUDE (saved_at) FROM csv_hours
