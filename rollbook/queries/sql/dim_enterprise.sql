SELECT enterprise_key, country, sme_flag, enterprise_name, communication_address,
       registration_date, state_code, state_name, district_code, district_name, pincode
FROM silver_enterprises
