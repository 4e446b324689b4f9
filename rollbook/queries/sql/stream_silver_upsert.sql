SELECT enterprise_key, enterprise_name, state_code, state_name, district_code, district_name,
       pincode,
       registration_date, communication_address, activities, run_id, batch_id, ingested_at
FROM silver_enterprises
