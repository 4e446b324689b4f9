WITH units AS (
    SELECT run_id, outcome, loaded_rows AS loaded, skipped_rows AS skipped FROM load_batches
    UNION ALL SELECT run_id, outcome, loaded_rows, skipped_rows FROM load_compacted
),
earlier AS (SELECT run_id, count(*) AS n FROM raw_records GROUP BY ALL)
SELECT run_id,
       if(run_id IN (SELECT run_id FROM compaction_entries), 'COMPACTED', 'BATCH') AS manifest_kind,
       count(outcome) AS unit_count,
       count(*) FILTER (outcome NOT IN ('LOADED', 'SKIPPED')) AS refused_units,
       coalesce(sum(loaded), 0)::BIGINT AS loaded_rows,
       coalesce(sum(skipped), 0)::BIGINT AS skipped_rows,
       coalesce(n, 0) + loaded_rows AS raw_rows,
       if(unit_count > 0 AND refused_units = 0, 'COMPLETED', 'FAILED') AS run_status
FROM (SELECT run_id FROM compaction_entries UNION SELECT run_id FROM manifest_lines)
LEFT JOIN units USING (run_id)
LEFT JOIN earlier USING (run_id)
GROUP BY run_id, n
