-- A range starts at 0 or at a page's end, if no page covers that offset, and runs to the next page.
WITH asked AS (
    SELECT * FROM api_response_outcomes WHERE source_state IN (SELECT state_name FROM known_states)
),
pages AS (
    SELECT *, page_offset + record_count AS page_end FROM asked
    WHERE outcome = 'ACCEPTED' AND record_count > 0
),
states AS (
    SELECT run_id, source_state, max(source_total) FILTER (outcome = 'ACCEPTED') AS total
    FROM asked GROUP BY ALL
),
starts AS (
    SELECT run_id, source_state, greatest(page_end, 0) AS from_offset FROM pages
    UNION SELECT run_id, source_state, 0 FROM states
),
uncovered AS (
    SELECT run_id, source_state, from_offset,
           min(page_offset) FILTER (page_offset > from_offset) AS next_page
    FROM starts LEFT JOIN pages USING (run_id, source_state)
    GROUP BY run_id, source_state, from_offset
    HAVING count(*) FILTER (page_offset <= from_offset AND from_offset < page_end) = 0
)
SELECT run_id, source_state,
       CASE WHEN next_page IS NOT NULL THEN 'GAP' WHEN total IS NULL THEN 'NO_PAGE' ELSE 'TAIL' END
           AS reason,
       from_offset, coalesce(next_page, total) AS to_offset
FROM uncovered JOIN states USING (run_id, source_state)
WHERE to_offset IS NULL OR from_offset < to_offset
