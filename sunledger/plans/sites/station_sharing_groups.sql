WITH RECURSIVE uses AS (
    SELECT DISTINCT name AS location, trim(unnest(string_split(stations, ',')), ' ') AS station
    FROM history_hours
    WHERE name IS NOT NULL
), links AS (
    SELECT DISTINCT a.location, b.location AS other
    FROM uses a JOIN uses b USING (station)
    WHERE station <> ''
), reached AS (
    SELECT DISTINCT name AS location, name AS member FROM history_hours WHERE name IS NOT NULL
    UNION
    SELECT reached.location, other FROM reached JOIN links ON links.location = member
)
SELECT
    reached.location, min(member) AS group_name, count(DISTINCT member) AS group_size,
    count(DISTINCT nullif(station, '')) AS group_stations
FROM reached LEFT JOIN uses ON uses.location = member
GROUP BY ALL
