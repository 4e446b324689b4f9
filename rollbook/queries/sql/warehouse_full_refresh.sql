SELECT 'bronze_records' AS model, count(*) AS row_count,
       count(DISTINCT (run_id, batch_id, source_offset, source_row_number)) AS key_count
FROM bronze_records
UNION ALL
SELECT 'silver_enterprises', count(*), count(DISTINCT enterprise_key) FROM silver_enterprises
UNION ALL
SELECT 'silver_activities', count(*), count(DISTINCT activity_key) FROM silver_activities
UNION ALL
SELECT 'dim_enterprise', count(*), count(DISTINCT enterprise_key) FROM dim_enterprise
UNION ALL
SELECT 'dim_geography', count(*), count(DISTINCT geo_key) FROM dim_geography
UNION ALL
SELECT 'dim_nic_code', count(*), count(DISTINCT nic_key) FROM dim_nic_code
UNION ALL
SELECT 'fct_registrations', count(*), count(DISTINCT registration_key) FROM fct_registrations
UNION ALL
SELECT 'bridge_enterprise_activity', count(*), count(DISTINCT (enterprise_key, nic_code))
FROM bridge_enterprise_activity
