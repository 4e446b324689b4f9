SELECT o.run_id, o.source_state, o.page_offset, count(*) AS responses,
       count(*) FILTER (outcome NOT IN ('ACCEPTED', 'REPEAT')) AS refused_responses,
       max(response_id) FILTER (outcome = 'ACCEPTED') AS response_id,
       max(record_count) FILTER (outcome = 'ACCEPTED') AS record_count,
       max(fetched_at) AS last_fetched_at
FROM api_response_outcomes o JOIN api_responses USING (response_id)
GROUP BY o.run_id, o.source_state, o.page_offset
