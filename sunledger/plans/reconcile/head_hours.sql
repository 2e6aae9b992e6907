SELECT
    location, (row_number() OVER (PARTITION BY location ORDER BY ts) - 1)::INTEGER AS item,
    * EXCLUDE (location, row_id, export_id, loaded_at)
FROM current_history
QUALIFY item < 24
