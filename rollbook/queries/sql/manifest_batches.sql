SELECT e.run_id, e.batch_id, line_id, count(*) OVER w AS entry_count, source_state, source_offset,
       record_count, batch_file, checksum,
       if(count(DISTINCT (checksum, batch_file)) OVER w > 1, 'CONFLICT', verdict) AS verdict
FROM manifest_entries e JOIN manifest_validation USING (line_id)
WHERE lower(status) = 'success' AND e.batch_id <> ''
WINDOW w AS (PARTITION BY e.run_id, e.batch_id)
QUALIFY line_id = max(line_id) OVER w
