SELECT enterprise_key, state_code, registration_date, pincode,
       upper(regexp_replace(enterprise_name, '[^A-Za-z0-9]', '', 'g')) AS name,
       upper(regexp_replace(communication_address, '[^A-Za-z0-9]', '', 'g')) AS address
FROM silver_enterprises
