SELECT run_id, batch_id, delivery, watermark, count(*) FILTER (is_late) AS late_rows,
       count(*) AS batch_rows, min(ingested_at) FILTER (is_late) AS earliest_ingested_at
FROM delivered_records
GROUP BY ALL
HAVING late_rows > 0
