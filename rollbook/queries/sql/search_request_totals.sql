WITH counted AS (
    SELECT request_id, count(result_no) AS total,
           greatest(1, ceil(total / size))::BIGINT AS total_pages,
           least(asked, total_pages) AS page_no
    FROM judged_requests LEFT JOIN request_matches USING (request_id)
    WHERE verdict = 'OK'
    GROUP BY request_id, size, asked
)
SELECT request_id, verdict, total, total_pages, page_no, page_no < total_pages AS has_next,
       page_no > 1 AS has_prev
FROM judged_requests LEFT JOIN counted USING (request_id)
