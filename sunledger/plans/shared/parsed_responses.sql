SELECT *, if(json_valid(body), body, NULL)::JSON AS document
FROM (SELECT DISTINCT * FROM forecast_responses)
