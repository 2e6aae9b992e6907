-- The forecast files that are JSON arrays of objects.
SELECT file_id, location, saved_at, document -> '$[*]' AS records
FROM (SELECT *, if(json_valid(content), content, NULL)::JSON AS document FROM forecast_files)
WHERE json_type(document) = 'ARRAY'
    AND list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT') = []
