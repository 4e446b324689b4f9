WITH accepted AS (
    SELECT run_id, source_state, page_offset, record_count,
           page_offset - lag(page_offset + record_count, 1, 0) OVER w AS gap,
           if(lead(page_offset) OVER w IS NULL,
              greatest(source_total - page_offset - record_count, 0), 0) AS missing_tail
    FROM api_response_outcomes
    WHERE outcome = 'ACCEPTED'
    WINDOW w AS (PARTITION BY run_id, source_state ORDER BY page_offset)
),
asked AS (
    SELECT run_id, source_state, page_offset, count(*) AS responses FROM api_responses GROUP BY ALL
)
SELECT run_id, source_state, page_offset, responses,
       CASE sign(gap) WHEN 1 THEN 'GAP' WHEN -1 THEN 'OVERLAP' WHEN 0 THEN 'OK'
                      ELSE 'UNANSWERED' END AS verdict,
       record_count, gap, missing_tail
FROM asked LEFT JOIN accepted USING (run_id, source_state, page_offset)
