-- The result of an extraction, apart from the names and checksums of the files.
SELECT run_id, source_state, page_offset AS source_offset,
       concat_ws('_', run_id, source_state, page_offset) AS batch_id, record_count,
       if(sum(record_count) OVER state >= arg_min(source_total, page_offset) OVER state,
          'COMPLETED', 'FAILED') AS state_status
FROM api_response_outcomes
WHERE outcome = 'ACCEPTED' AND source_state IN (SELECT state_name FROM known_states)
WINDOW state AS (PARTITION BY run_id, source_state)
QUALIFY record_count > 0
