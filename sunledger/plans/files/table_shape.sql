SELECT
    f.file_id, f.location, count(line.pos) AS row_count,
    coalesce(len(head.cells), 0)::INTEGER AS column_count,
    count(*) FILTER (len(line.cells) <> len(head.cells)) AS ragged_rows,
    array_to_string(head.cells, ', ') AS headers
FROM history_files f
LEFT JOIN csv_lines head ON head.file_id = f.file_id AND head.pos = -1
LEFT JOIN csv_lines line ON line.file_id = f.file_id AND line.pos >= 0
GROUP BY f.file_id, f.location, head.cells
