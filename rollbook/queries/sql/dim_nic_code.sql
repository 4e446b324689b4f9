SELECT md5(nic_code) AS nic_key, nic_code, min(nic_description) AS nic_description
FROM silver_activities
GROUP BY nic_code
