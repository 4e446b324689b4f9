WITH listed AS (
    SELECT m.*, source_path FROM manifest_batches m JOIN manifest_validation USING (line_id)
),
booked AS (SELECT * REPLACE (concat(run_id) AS run_id) FROM load_ledger)
SELECT run_id, batch_id, record_count AS manifest_rows, loaded_rows AS ledger_rows,
       coalesce(row_count, 0) AS raw_rows, load_status,
       CASE WHEN line_id IS NULL THEN 'NOT_IN_MANIFEST'
            WHEN m.verdict <> 'OK' THEN 'BAD_MANIFEST'
            WHEN raw_rows = 0 AND load_status IN ('LOADED', 'LOADING') THEN 'RAW_MISSING'
            WHEN raw_rows = 0 THEN 'PENDING'
            WHEN raw_rows <> record_count THEN 'COUNT_MISMATCH'
            WHEN file_count > 1 OR offset_count > 1 OR r.source_offset <> m.source_offset
              OR r.source_file <> source_path THEN 'LINEAGE_MISMATCH'
            WHEN load_status IS DISTINCT FROM 'LOADED' THEN 'LEDGER_BEHIND'
            WHEN expected_rows = record_count AND loaded_rows = record_count
             AND l.checksum = m.checksum THEN 'OK'
            ELSE 'LEDGER_MISMATCH' END AS verdict
FROM listed m
FULL JOIN booked l USING (run_id, batch_id)
FULL JOIN raw_batch_audit r USING (run_id, batch_id)
