SELECT request_id, location, start_date, end_date FROM request_ranges
