-- The data lines that have as many cells as their header.
SELECT line.*, head.cells AS header
FROM csv_lines line
JOIN csv_lines head ON head.file_id = line.file_id AND head.pos = -1
WHERE line.pos >= 0 AND len(line.cells) = len(head.cells)
