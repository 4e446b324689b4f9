WITH vouched AS (
    SELECT batch_file FROM manifest_entries WHERE lower(status) = 'success'
    UNION SELECT batch_file FROM compaction_entries
)
SELECT file_uri, run_id, source_state, size_bytes, modified_at, 'ORPHAN_BATCH_ARTIFACT' AS reason
FROM stored_files JOIN stored_file_inventory USING (file_uri) ANTI JOIN vouched
    ON file_uri = batch_file
