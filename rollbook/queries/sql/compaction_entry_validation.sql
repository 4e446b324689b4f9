WITH listings AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, b.batch_id ORDER BY entry_id) AS mention
    FROM compaction_listings
),
faults AS (
    SELECT entry_id, count(*) AS n, sum(b.record_count) AS listed_rows,
           bool_or(b.batch_id || b.batch_offset || b.record_count || b.checksum
               || b.source_file IS NULL)
               AS incomplete,
           bool_or(mention > 1) AS repeated,
           bool_or(b.batch_id <> concat_ws('_', run_id, source_state, b.batch_offset)
                   OR b.batch_offset < 0 OR b.record_count < 1 OR b.checksum = '') AS bad,
           list(b.source_file) AS source_files
    FROM listings GROUP BY ALL
),
described AS (
    SELECT *, format('registry/raw/run_id={}/state={}/batches/', run_id, source_state) AS folder
    FROM compaction_entries LEFT JOIN faults USING (entry_id)
)
SELECT entry_id, run_id, coalesce(n, 0)::INTEGER AS batch_count,
       CASE WHEN concat(source_state) = '' OR n IS NULL THEN 'INVALID_RECORD'
            WHEN incomplete THEN 'INCOMPLETE_BATCH'
            WHEN record_count IS DISTINCT FROM listed_rows THEN 'COUNT_MISMATCH'
            WHEN concat(checksum) = '' THEN 'MISSING_CHECKSUM'
            WHEN NOT starts_with(regexp_extract(concat(batch_file), '(?s)^(s3|gs)://[^/]+/(.*)', 2),
                folder)
                THEN 'BAD_PATH'
            WHEN repeated THEN 'DUPLICATE_BATCH'
            WHEN bad THEN 'BAD_BATCH'
            WHEN len([x FOR x IN source_files IF NOT starts_with(x, folder)]) > 0
                THEN 'BAD_SOURCE_PATH'
            ELSE 'OK' END AS verdict
FROM described
