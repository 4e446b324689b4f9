WITH latest AS (
    SELECT e.* FROM manifest_entries e JOIN manifest_validation USING (line_id)
    WHERE verdict = 'OK'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY e.run_id, e.batch_id)
)
SELECT run_id, source_state, count(*) AS batch_count, sum(l.record_count)::BIGINT AS record_count,
       max(source_offset + l.record_count) AS next_offset, max(persisted_at) AS last_persisted_at
FROM latest l
GROUP BY run_id, source_state
