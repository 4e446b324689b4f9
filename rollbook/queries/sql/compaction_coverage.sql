WITH listed AS (
    SELECT run_id, concat(b.batch_id) AS batch_id, count(*) AS n, first(b) AS one
    FROM compaction_listings GROUP BY ALL
)
SELECT run_id, batch_id, coalesce(n, 0) AS times_listed,
       CASE WHEN n IS NULL THEN 'NOT_COMPACTED'
            WHEN line_id IS NULL THEN 'NOT_IN_MANIFEST'
            WHEN n > 1 THEN 'LISTED_TWICE'
            WHEN one.batch_offset = source_offset AND one.record_count = record_count
             AND one.checksum = checksum AND one.source_uri = batch_file THEN 'MATCH'
            ELSE 'FIELDS_DIFFER' END AS verdict
FROM manifest_batches FULL JOIN listed USING (run_id, batch_id)
WHERE run_id IN (SELECT run_id FROM compaction_entries)
