SELECT
    file_id, location, (generate_subscripts(records, 1) - 1)::INTEGER AS pos,
        unnest(records) AS record
FROM json_files
