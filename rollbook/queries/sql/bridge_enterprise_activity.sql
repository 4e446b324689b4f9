SELECT enterprise_key, nic_key, nic_code, a.nic_description
FROM silver_activities a LEFT JOIN dim_nic_code USING (nic_code)
