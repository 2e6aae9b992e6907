SELECT response_id, generate_subscripts(days, 1) - 1 AS day_pos, unnest(days) AS day
FROM (SELECT response_id, document -> '$.days[*]' AS days FROM parsed_responses)
