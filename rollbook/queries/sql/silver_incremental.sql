SELECT enterprise_key, enterprise_name, state_code, state_name, district_code, district_name,
       pincode, registration_date, communication_address, run_id, batch_id, ingested_at,
       min(delivery) OVER (PARTITION BY enterprise_key) AS first_delivery, delivery AS last_delivery
FROM enterprise_writes
QUALIFY delivery = max(delivery) OVER (PARTITION BY enterprise_key)
