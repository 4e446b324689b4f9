SELECT m.*
FROM request_matches m
JOIN judged_requests USING (request_id)
JOIN search_request_totals USING (request_id)
WHERE ceil(result_no / size) = page_no
