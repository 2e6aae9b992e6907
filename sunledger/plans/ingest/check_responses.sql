SELECT response_id, request_id, status, outcome, hours FROM judged_responses
