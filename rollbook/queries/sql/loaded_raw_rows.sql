SELECT r.* EXCLUDE (file_uri), m.run_id, source_state, m.batch_id, source_path AS source_file,
       source_offset, TIMESTAMP '2026-08-20 00:00:00' AS ingested_at
FROM load_batches
JOIN manifest_batches m USING (run_id, batch_id)
JOIN manifest_validation USING (line_id)
JOIN batch_csv_records r ON file_uri = batch_file
WHERE outcome = 'LOADED'
UNION ALL BY NAME
SELECT r.* EXCLUDE (file_uri), c.run_id, source_state,
       TIMESTAMP '2026-08-20 00:00:00' AS ingested_at
FROM load_compacted
JOIN listing_checks c USING (entry_id)
JOIN compacted_csv_records r ON file_uri = batch_file AND r.batch_id = b.batch_id
WHERE outcome = 'LOADED' AND NOT is_present
