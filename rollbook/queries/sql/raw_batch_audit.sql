SELECT run_id, batch_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       min(source_file) AS source_file, count(DISTINCT source_offset) AS offset_count,
       min(source_offset) AS source_offset
FROM raw_records
GROUP BY run_id, batch_id
