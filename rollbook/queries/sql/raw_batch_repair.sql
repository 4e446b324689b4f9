WITH broken AS (
    SELECT r.*, m.batch_file, m.checksum
    FROM batch_reconciliation r JOIN manifest_batches m USING (run_id, batch_id)
    WHERE r.verdict NOT IN ('OK', 'PENDING', 'NOT_IN_MANIFEST', 'BAD_MANIFEST')
),
copies AS (
    SELECT k.run_id, k.batch_id, manifest_rows, 'BATCH_FILE' AS kind, 0 AS entry_id,
           r.* EXCLUDE (file_uri)
    FROM broken k
    JOIN stored_file_inventory i ON i.file_uri = k.batch_file AND i.sha256 = k.checksum
    JOIN batch_csv_records r ON r.file_uri = k.batch_file
    UNION ALL BY NAME
    SELECT k.run_id, manifest_rows, 'COMPACTED_FILE' AS kind, e.entry_id, r.* EXCLUDE (file_uri)
    FROM broken k
    JOIN compaction_listings l
      ON l.run_id = k.run_id AND l.b.batch_id = k.batch_id AND l.b.checksum = k.checksum
    JOIN compaction_entries e ON e.entry_id = l.entry_id
    JOIN compaction_entry_validation v ON v.entry_id = l.entry_id AND v.verdict = 'OK'
    JOIN stored_file_inventory i ON i.file_uri = e.batch_file AND i.sha256 = e.checksum
    JOIN compacted_csv_records r ON r.file_uri = e.batch_file AND r.batch_id = k.batch_id
),
whole AS (
    SELECT * FROM copies
    QUALIFY count(*) OVER (PARTITION BY run_id, batch_id, kind, entry_id) = manifest_rows
),
fresh AS (
    SELECT * FROM whole
    QUALIFY rank() OVER (PARTITION BY run_id, batch_id ORDER BY kind, entry_id) = 1
),
gains AS (
    SELECT run_id, batch_id, min(kind) AS kind, min(ingested_at) AS earliest,
           count(kind) - count(ingested_at) AS gain
    FROM (SELECT * FROM fresh UNION ALL BY NAME SELECT * FROM raw_records)
    GROUP BY run_id, batch_id, lg_st_code, state_name, lg_dt_code, district_name, pincode,
             registration_date, enterprise_name, communication_address, activities
),
done AS (
    SELECT run_id, batch_id, min(kind) AS source,
           coalesce(min(earliest), TIMESTAMP '2026-08-20 00:00:00') AS ingested_at,
           sum(greatest(gain, 0))::BIGINT AS added, sum(greatest(-gain, 0))::BIGINT AS removed
    FROM gains GROUP BY ALL HAVING source IS NOT NULL
)
SELECT run_id, batch_id, verdict, coalesce(source, 'NONE') AS repaired_from, ingested_at,
       raw_rows AS rows_before, if(source IS NULL, raw_rows, manifest_rows) AS rows_after,
       coalesce(added, 0) AS rows_added, coalesce(removed, 0) AS rows_removed
FROM broken LEFT JOIN done USING (run_id, batch_id)
