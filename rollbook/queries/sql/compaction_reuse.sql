WITH entries AS (
    SELECT e.run_id, count(*) AS n,
           count(*) FILTER (concat(batch_file) = '' OR concat(checksum) = '' OR batches IS NULL
               OR record_count IS DISTINCT
               FROM coalesce(list_sum([b.record_count FOR b IN batches]), 0))
               AS bad,
           count(*) FILTER (file_uri IS NULL) AS lost
    FROM compaction_entries e LEFT JOIN stored_file_inventory
      ON file_uri = batch_file AND sha256 = checksum AND size_bytes > 0
    GROUP BY ALL
),
unmatched AS (
    SELECT run_id, count(*) AS differing FROM compaction_coverage WHERE verdict <> 'MATCH'
    GROUP BY ALL
)
SELECT run_id, coalesce(n, 0) AS entry_count, coalesce(differing, 0) AS unmatched_batches,
       coalesce(bad, 0) AS bad_entries, coalesce(lost, 0) AS bad_files,
       CASE WHEN n IS NULL THEN 'NO_COMPACTION'
            WHEN differing IS NULL AND bad = 0 AND lost = 0 THEN 'REUSABLE'
            ELSE 'REBUILD' END AS verdict
FROM (SELECT run_id FROM manifest_batches UNION SELECT run_id FROM compaction_entries)
LEFT JOIN entries USING (run_id)
LEFT JOIN unmatched USING (run_id)
