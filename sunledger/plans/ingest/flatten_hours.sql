SELECT * EXCLUDE (request_id, fetched_at, hour) FROM good_hours
