SELECT DISTINCT md5(concat(state_code, '|', district_code, '|', pincode)) AS geo_key, country,
       state_code, state_name, district_code, district_name, pincode
FROM silver_enterprises
