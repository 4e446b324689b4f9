WITH writes AS (
    SELECT batch_id, run_id, source_state, batch_file AS source_file, source_offset,
           record_count AS expected_rows, loaded_rows, checksum, outcome AS load_status
    FROM load_batches JOIN manifest_batches USING (run_id, batch_id)
    WHERE outcome IN ('LOADED', 'FAILED')
    UNION ALL
    SELECT b.batch_id, c.run_id, source_state, coalesce(b.source_uri, b.source_file),
           b.batch_offset,
           b.record_count, if(outcome = 'LOADED', b.record_count, 0), b.checksum, outcome
    FROM load_compacted JOIN listing_checks c USING (entry_id)
    WHERE outcome = 'LOADED' OR outcome = 'FAILED' AND NOT is_present
)
SELECT *, if(batch_id IN (SELECT batch_id FROM load_ledger), 'UPDATED', 'INSERTED') AS merge_action
FROM writes
QUALIFY run_id = max(run_id) OVER (PARTITION BY batch_id)
UNION ALL
SELECT * EXCLUDE (loaded_at, error_message), 'KEPT' FROM load_ledger ANTI JOIN writes
    USING (batch_id)
