SELECT run_id, date_trunc('hour', ingested_at) AS hour_start, count(*) AS row_count,
       count(DISTINCT batch_id) AS batch_count, count(reason) AS rejected_rows
FROM bronze_records LEFT JOIN rejected_names
    USING (run_id, batch_id, source_offset, source_row_number)
GROUP BY ALL
