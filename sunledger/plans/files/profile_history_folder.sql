WITH fields AS (
    SELECT file_id, generate_subscripts(cells, 1) - 1 AS position, unnest(cells) AS column_name,
        len(cells) AS column_count
    FROM csv_lines
    WHERE pos = -1
), sizes AS (
    SELECT file_id, count(*) AS row_count FROM csv_lines WHERE pos >= 0 GROUP BY file_id
), cells AS (
    SELECT *, if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
        TRY_CAST(cell AS DOUBLE), NULL) AS number
    FROM (
        SELECT file_id, generate_subscripts(cells, 1) - 1 AS position, unnest(cells) AS cell
        FROM csv_records)
    WHERE cell NOT IN ('', 'NA')
)
SELECT
    file_id, coalesce(fields.position, -1)::INTEGER AS position, column_name,
    coalesce(row_count, 0) AS row_count, coalesce(column_count, 0)::INTEGER AS column_count,
    CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN count(number) = count(cell) THEN 'number'
        WHEN count(number) = 0 THEN 'text'
        ELSE 'mixed'
    END AS kind,
    count(cell) AS value_count, count(number) AS number_count,
    min(number) AS min_number, max(number) AS max_number
FROM history_files
LEFT JOIN sizes USING (file_id)
LEFT JOIN fields USING (file_id)
LEFT JOIN cells USING (file_id, position)
GROUP BY file_id, fields.position, column_name, row_count, column_count
