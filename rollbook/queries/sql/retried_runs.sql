-- The outcome of retrying each run, with the raw rows that it appends.
WITH extraction AS (
    SELECT run_id, sum(r.records_written) AS written,
           bool_and(outcome IN ('SKIP', 'COMPLETED') AND total_records IS NOT NULL)
               AND written >= sum(total_records) AS is_complete
    FROM extract_resume r JOIN state_checkpoints USING (run_id, source_state) GROUP BY run_id
),
judged AS (
    SELECT run_id,
           (SELECT coalesce(sum(record_count), 0)::BIGINT FROM manifest_batches m
            WHERE m.run_id = n.run_id) AS manifest_rows,
           (SELECT bool_and(verdict = 'OK') FROM batch_reconciliation b
            WHERE b.run_id = n.run_id) AS is_loaded,
           (SELECT bool_and(outcome IN ('REUSED', 'COMPACTED')) FROM compact_run c
            WHERE c.run_id = n.run_id) AS is_compacted
    FROM (SELECT run_id FROM checkpoint_saves UNION SELECT run_id FROM manifest_lines) n
),
runs AS (
    SELECT run_id, manifest_rows,
           CASE WHEN is_complete IS NOT TRUE OR manifest_rows = 0 OR manifest_rows < written
                THEN 'EXTRACT_FAILED'
                WHEN is_loaded THEN 'ALREADY_LOADED'
                WHEN NOT is_compacted THEN 'COMPACT_FAILED' END AS early_end
    FROM judged LEFT JOIN extraction USING (run_id)
),
new_files AS (
    SELECT m.*, source_path, raw_rows,
           bool_or(r.verdict IN ('RAW_MISSING', 'COUNT_MISMATCH', 'LINEAGE_MISMATCH',
                                 'LEDGER_MISMATCH')
                   OR NOT starts_with(source_path, 'registry/raw/run_id=' || m.run_id
                                      || '/state=' || m.source_state || '/batches/'))
               OVER (PARTITION BY m.run_id, m.source_state, chunk_no) AS is_refused
    FROM compact_run c
    JOIN manifest_batches m USING (run_id, batch_id)
    JOIN batch_reconciliation r USING (run_id, batch_id)
    JOIN runs USING (run_id)
    JOIN manifest_validation USING (line_id)
    WHERE c.outcome = 'COMPACTED' AND early_end IS NULL
),
old_files AS (
    SELECT run_id, outcome <> 'LOADED' AS is_refused
    FROM load_compacted JOIN compaction_reuse USING (run_id) JOIN runs USING (run_id)
    WHERE verdict = 'REUSABLE' AND early_end IS NULL
),
appended AS (
    SELECT r.* EXCLUDE (file_uri), run_id, source_state, batch_id, source_path AS source_file,
           source_offset
    FROM new_files JOIN batch_csv_records r ON file_uri = batch_file
    WHERE raw_rows = 0 AND NOT is_refused
    UNION ALL BY NAME
    SELECT * EXCLUDE (ingested_at) FROM loaded_raw_rows
    WHERE run_id IN (SELECT run_id FROM old_files)
)
SELECT run_id,
       coalesce(early_end,
                if(run_id IN (SELECT run_id FROM new_files WHERE is_refused
                              UNION SELECT run_id FROM old_files WHERE is_refused),
                   'LOAD_FAILED', 'COMPLETED')) AS outcome,
       manifest_rows,
       (SELECT coalesce(list(a), []) FROM appended a WHERE a.run_id = runs.run_id) AS new_rows
FROM runs
