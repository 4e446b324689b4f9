WITH RECURSIVE listed AS (
    SELECT e.run_id, e.batch_id, record_count, verdict
    FROM manifest_entries e JOIN artifact_validation USING (line_id)
    WHERE status = 'SUCCESS'
    QUALIFY line_id = min(line_id) OVER (PARTITION BY e.run_id, e.batch_id)
),
walk AS (
    SELECT run_id, source_state, if(status = 'COMPLETED', 'SKIP', NULL) AS outcome,
           last_completed_offset AS next_offset, records_written, 0::BIGINT AS recovered_batches,
           NULL::VARCHAR AS detail, total_records
    FROM state_checkpoints
    UNION ALL
    SELECT run_id, source_state,
           CASE WHEN verdict IS NULL THEN 'FETCH'
                WHEN verdict <> 'OK' THEN 'BATCH_ARTIFACT_INVALID'
                WHEN gained = 0 THEN 'INVALID_COUNT'
                WHEN records_written + gained >= total_records THEN 'COMPLETED' END,
           next_offset + gained, records_written + gained, recovered_batches + sign(gained),
           nullif(verdict, 'OK'), total_records
    FROM (SELECT w.*, verdict, if(verdict = 'OK' AND record_count >= 1, record_count, 0) AS gained
          FROM walk w LEFT JOIN listed l
            ON l.run_id = w.run_id
                AND batch_id = concat_ws('_', w.run_id, source_state, next_offset)
          WHERE w.outcome IS NULL)
)
SELECT * EXCLUDE (total_records) FROM walk WHERE outcome IS NOT NULL
