WITH seen AS (
    SELECT enterprise_key, count(*) AS sightings, count(DISTINCT run_id) AS run_count,
           min(ingested_at) AS first_ingested_at
    FROM named_records GROUP BY ALL
)
SELECT enterprise_key, e.run_id, batch_id, e.source_file, e.source_offset, ingested_at, load_status,
       checksum, sightings, run_count, first_ingested_at
FROM silver_enterprises e JOIN seen USING (enterprise_key) LEFT JOIN load_ledger USING (batch_id)
