SELECT md5(enterprise_key || '|' || nic_code) AS activity_key, enterprise_key, nic_code,
       nic_description, delivery AS last_delivery, delivery < s.last_delivery AS is_stale
FROM enterprise_writes
JOIN activity_codes USING (activities)
JOIN silver_incremental s USING (enterprise_key)
QUALIFY delivery = max(delivery) OVER (PARTITION BY enterprise_key, nic_code)
