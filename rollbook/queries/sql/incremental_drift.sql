WITH codes AS (
    SELECT enterprise_key, count(*) FILTER (f.activity_key IS NULL) AS extra,
           count(*) FILTER (i.activity_key IS NULL) AS missing
    FROM silver_activities f FULL JOIN activities_incremental i USING (enterprise_key, nic_code)
    GROUP BY ALL
)
SELECT enterprise_key,
       CASE WHEN i.run_id IS NULL THEN 'MISSING'
            WHEN (i.run_id, i.batch_id, i.ingested_at) <> (f.run_id, f.batch_id, f.ingested_at)
                THEN 'OUTDATED'
            ELSE 'CURRENT' END AS row_state,
       coalesce(extra, 0) AS extra_codes, coalesce(missing, 0) AS missing_codes
FROM silver_enterprises f
LEFT JOIN silver_incremental i USING (enterprise_key)
LEFT JOIN codes USING (enterprise_key)
WHERE row_state <> 'CURRENT' OR extra_codes + missing_codes > 0
