SELECT md5(concat(enterprise_name, '|', state_code, '|', district_code, '|', registration_date))
           AS enterprise_key,
       'IND' AS country, state_code, state_name, district_code, district_name, pincode,
       1 AS sme_flag, registration_date, enterprise_name, communication_address, activities,
       run_id, batch_id, source_file, source_offset, ingested_at
FROM bronze_records
WHERE regexp_matches(enterprise_name, '[A-Za-z]') AND NOT contains(enterprise_name, chr(10))
QUALIFY row_number() OVER (
    PARTITION BY enterprise_name, state_code, district_code, registration_date
    ORDER BY ingested_at DESC, batch_id DESC, source_offset DESC, run_id DESC,
             source_row_number DESC) = 1
