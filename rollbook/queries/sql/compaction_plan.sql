WITH RECURSIVE candidates AS (
    SELECT unnest([100, 100000])::BIGINT AS max_rows, run_id, batch_id, source_state, source_offset,
           record_count
    FROM manifest_batches WHERE verdict = 'OK'
),
queue AS (
    SELECT *, row_number() OVER (PARTITION BY max_rows, run_id, source_state ORDER BY source_offset)
        AS n
    FROM candidates WHERE record_count <= max_rows
),
packed AS (
    SELECT *, 0 AS chunk_no, record_count AS filled FROM queue WHERE n = 1
    UNION ALL
    SELECT q.*, chunk_no + (filled + q.record_count > q.max_rows)::INTEGER,
           q.record_count + if(filled + q.record_count > q.max_rows, 0, filled)
    FROM packed p JOIN queue q
      ON (q.max_rows, q.run_id, q.source_state, q.n) = (p.max_rows, p.run_id, p.source_state,
          p.n + 1)
)
SELECT c.*, chunk_no,
       max(filled) OVER (PARTITION BY max_rows, run_id, c.source_state, chunk_no) AS chunk_rows
FROM candidates c LEFT JOIN packed USING (max_rows, run_id, batch_id)
