WITH sizes AS (SELECT file_uri AS batch_file, count(*) AS n FROM batch_csv_records GROUP BY ALL)
SELECT m.run_id, batch_id,
       CASE WHEN verdict <> 'OK' THEN 'INVALID'
            WHEN load_status = 'LOADED' AND l.checksum = m.checksum
             AND expected_rows = record_count AND l.loaded_rows = record_count THEN 'SKIPPED'
            WHEN load_status = 'LOADED' THEN 'LEDGER_MISMATCH'
            WHEN load_status = 'LOADING' THEN 'STILL_LOADING'
            WHEN n = record_count THEN 'LOADED'
            ELSE 'FAILED' END AS outcome,
       if(outcome = 'LOADED', record_count, 0) AS loaded_rows,
       if(outcome = 'SKIPPED', record_count, 0) AS skipped_rows
FROM manifest_batches m LEFT JOIN load_ledger l USING (batch_id) LEFT JOIN sizes USING (batch_file)
WHERE m.run_id NOT IN (SELECT run_id FROM compaction_entries)
