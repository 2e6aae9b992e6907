-- The non-empty lines of every history file, split into cells. The header is at pos -1.
SELECT
    file_id, location, saved_at, pos::INTEGER AS pos,
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda cell: if(
            starts_with(cell, '"'),
            replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"'),
            cell)) AS cells
FROM (
    SELECT file_id, location, saved_at, generate_subscripts(lines, 1) - 2 AS pos,
        unnest(lines) AS line
    FROM (
        SELECT *, list_filter(
            regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n'),
            lambda line: line <> '') AS lines
        FROM history_files))
