SELECT md5(enterprise_key || '|' || nic_code) AS activity_key, enterprise_key, nic_code,
       nic_description
FROM silver_enterprises JOIN activity_codes USING (activities)
