SELECT * EXCLUDE (ingested_at, source_state, row_order, delivery, watermark, is_late),
       (row_number() OVER (PARTITION BY run_id, batch_id, source_offset
           ORDER BY row_order))::INTEGER
           AS source_row_number,
       ingested_at, delivery
FROM delivered_records
WHERE NOT is_late
