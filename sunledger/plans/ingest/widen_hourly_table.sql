WITH members AS (
    SELECT unnest(json_keys(hour)) AS key_name, unnest(hour -> '$.*') AS value FROM good_hours
), tallies AS (
    SELECT
        key_name,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(json_type(value))
        END AS kind,
        count(*) FILTER (json_type(value) <> 'NULL') AS n,
        min(TRY_CAST(value::VARCHAR AS DOUBLE)) AS low,
        max(TRY_CAST(value::VARCHAR AS DOUBLE)) AS high
    FROM members
    GROUP BY key_name, kind
)
SELECT
    key_name, kind, (SELECT count(*) FROM good_hours) AS hours, n AS value_count,
    (sum(n) OVER (PARTITION BY key_name) - n)::BIGINT AS misfits,
    low AS min_number, high AS max_number
FROM tallies
QUALIFY row_number() OVER (PARTITION BY key_name ORDER BY n DESC, kind) = 1
