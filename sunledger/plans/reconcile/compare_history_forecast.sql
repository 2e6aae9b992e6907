WITH chosen AS (
    SELECT file_id AS forecast_id, location
    FROM json_files
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY saved_at DESC, file_id DESC) = 1
), members AS (
    SELECT
        file_id AS forecast_id, pos,
        unnest(json_keys(record)) AS column_name, unnest(record -> '$.*') AS value
    FROM json_records
), named AS (
    SELECT file_id, location, generate_subscripts(cells, 1) AS slot, unnest(cells) AS column_name
    FROM csv_lines
    WHERE pos = -1
), compared AS (
    SELECT *, if(
        (forecast_id, column_name) IN (SELECT (forecast_id, column_name) FROM members),
        'shared', 'missing') AS status
    FROM named JOIN chosen USING (location)
    WHERE slot > 2
), history_side AS (
    SELECT file_id, column_name, pos, nullif(cells[slot], '') AS cell
    FROM (
        SELECT file_id, cells, row_number() OVER (PARTITION BY file_id ORDER BY r.pos) - 1 AS pos
        FROM csv_records r)
    JOIN compared USING (file_id)
    WHERE pos < 24 AND status = 'shared'
), forecast_side AS (
    SELECT file_id, column_name, pos, value
    FROM (SELECT file_id AS forecast_id, pos FROM json_records)
    JOIN compared USING (forecast_id)
    LEFT JOIN members USING (forecast_id, column_name, pos)
    WHERE pos < 24 AND status = 'shared'
)
SELECT
    file_id, column_name, coalesce(pos, -1)::INTEGER AS pos, location, status,
    if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
        TRY_CAST(cell AS DOUBLE), NULL) AS history_num,
    TRY_CAST(value::VARCHAR AS DOUBLE) AS forecast_num,
    if(history_num IS NULL, cell, NULL) AS history_text,
    CASE
        WHEN json_type(value) = 'ARRAY' THEN coalesce(array_to_string(value ->> '$[*]', ','), '')
        WHEN forecast_num IS NULL THEN value ->> '$'
    END AS forecast_text
FROM compared
LEFT JOIN (FROM history_side FULL JOIN forecast_side USING (file_id, column_name, pos))
    USING (file_id, column_name)
