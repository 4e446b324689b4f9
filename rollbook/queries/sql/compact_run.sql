WITH RECURSIVE judged AS (
    SELECT m.run_id, batch_id, m.source_state, source_offset, record_count,
           CASE WHEN r.verdict = 'REUSABLE' THEN 'REUSED'
                WHEN m.verdict <> 'OK' OR record_count > 100000 THEN 'INVALID'
                WHEN file_uri IS NULL THEN 'FILE_MISSING'
                WHEN sha256 <> checksum THEN 'CHECKSUM_MISMATCH'
                WHEN file_kind <> 'BATCH' THEN 'BAD_HEADER'
                WHEN row_count <> record_count THEN 'COUNT_MISMATCH'
                ELSE 'COMPACTED' END AS outcome
    FROM manifest_batches m
    JOIN compaction_reuse r USING (run_id)
    LEFT JOIN stored_file_inventory ON file_uri = batch_file
),
queue AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, source_state ORDER BY source_offset) AS n
    FROM judged WHERE outcome = 'COMPACTED'
),
packed AS (
    SELECT *, 0 AS chunk_no, record_count AS filled FROM queue WHERE n = 1
    UNION ALL
    SELECT q.*, chunk_no + (filled + q.record_count > 100000)::INTEGER,
           q.record_count + if(filled + q.record_count > 100000, 0, filled)
    FROM packed p JOIN queue q ON (q.run_id, q.source_state, q.n) = (p.run_id, p.source_state,
        p.n + 1)
)
SELECT run_id, batch_id, j.outcome, chunk_no,
       max(filled) OVER (PARTITION BY run_id, j.source_state, chunk_no) AS chunk_rows
FROM judged j LEFT JOIN packed USING (run_id, batch_id)
