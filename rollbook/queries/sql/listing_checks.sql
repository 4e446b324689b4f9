-- Each listed batch against the ledger, the raw table and the rows in its compacted file.
WITH in_raw AS (
    SELECT run_id, batch_id, count(*) AS n, list(DISTINCT (source_file, source_offset)) AS origins
    FROM raw_records GROUP BY ALL
),
in_file AS (
    SELECT file_uri, batch_id, count(*) AS n, list(DISTINCT (source_file, source_offset)) AS origins
    FROM compacted_csv_records GROUP BY ALL
)
SELECT c.*, load_status, r.n IS NOT NULL AS is_present,
       coalesce(l.expected_rows = b.record_count AND l.loaded_rows = b.record_count
                AND l.checksum = b.checksum, false) AS ledger_agrees,
       coalesce(r.n = b.record_count AND r.origins = [(b.source_file, b.batch_offset)], false)
           AS raw_agrees,
       coalesce(f.n = b.record_count AND f.origins = [(b.source_file, b.batch_offset)], false)
           AS file_agrees
FROM compaction_listings c
LEFT JOIN load_ledger l ON l.batch_id = b.batch_id
LEFT JOIN in_raw r ON r.run_id = c.run_id AND r.batch_id = b.batch_id
LEFT JOIN in_file f ON f.file_uri = c.batch_file AND f.batch_id = b.batch_id
