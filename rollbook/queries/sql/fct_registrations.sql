SELECT enterprise_key AS registration_key, enterprise_key, geo_key, e.country, sme_flag,
       registration_date, run_id, batch_id, ingested_at
FROM silver_enterprises e LEFT JOIN dim_geography USING (state_code, district_code, pincode)
