WITH steps AS (SELECT unnest([1, 2, 3]) AS step),
kept AS (
    SELECT * FROM steps JOIN enterprise_writes ON delivery <= step
    QUALIFY delivery = max(delivery) OVER (PARTITION BY step, enterprise_key)
),
codes AS (
    SELECT DISTINCT step, enterprise_key, nic_code
    FROM steps JOIN enterprise_writes ON delivery <= step JOIN activity_codes USING (activities)
),
places AS (
    SELECT DISTINCT step, state_code, state_name, district_code, district_name, pincode FROM kept
),
model_rows AS (
    SELECT step, 'bronze_records' AS model FROM steps JOIN bronze_incremental ON delivery <= step
    UNION ALL SELECT step, unnest(['silver_enterprises', 'dim_enterprise']) FROM kept
    UNION ALL SELECT step, unnest(['silver_activities', 'bridge_enterprise_activity']) FROM codes
    UNION ALL SELECT step, 'dim_geography' FROM places
    UNION ALL SELECT step, 'dim_nic_code' FROM codes GROUP BY step, nic_code
    UNION ALL SELECT step, 'fct_registrations'
              FROM kept LEFT JOIN places USING (step, state_code, district_code, pincode)
),
models AS (
    SELECT step, unnest(['bronze_records', 'silver_enterprises', 'silver_activities',
                         'dim_enterprise', 'dim_geography', 'dim_nic_code', 'fct_registrations',
                         'bridge_enterprise_activity']) AS model
    FROM steps
)
SELECT step AS delivery, model, count(r.step) AS row_count
FROM models LEFT JOIN model_rows r USING (step, model)
GROUP BY ALL
