-- One row per batch that a compaction entry lists.
SELECT entry_id, run_id, source_state, batch_file, unnest(batches) AS b FROM compaction_entries
