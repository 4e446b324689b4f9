-- The raw rows that the landed pages add to the raw table.
WITH claimed AS (
    SELECT batch_id FROM raw_records
    UNION SELECT batch_id FROM load_ledger WHERE load_status IN ('LOADED', 'LOADING')
),
fields AS (
    SELECT batch_id, nullif(nullif(COLUMNS(* EXCLUDE (response_id, record_no, batch_id)), ''),
        'NULL')
    FROM api_page_records ANTI JOIN claimed USING (batch_id)
)
SELECT f.* EXCLUDE (batch_id), run_id, source_state, batch_id, batch_id AS source_file,
       source_offset, (SELECT max(ingested_at) + INTERVAL 1 HOUR FROM raw_records) AS ingested_at
FROM fields f JOIN extracted_batches USING (batch_id)
