-- The raw rows in the stored batch files that agree with their manifest entry.
SELECT r.* EXCLUDE (file_uri), m.run_id, m.source_state, batch_id, batch_file AS source_file,
       source_offset, modified_at AS ingested_at
FROM stored_files
JOIN stored_file_inventory USING (file_uri)
JOIN batch_csv_records r USING (file_uri)
JOIN manifest_batches m ON batch_file = file_uri AND checksum = sha256 AND record_count = row_count
WHERE verdict = 'OK'
