-- The version of each enterprise that each delivery writes.
SELECT md5(concat(enterprise_name, '|', state_code, '|', district_code, '|', registration_date))
           AS enterprise_key, *
FROM bronze_incremental
WHERE regexp_matches(enterprise_name, '[A-Za-z]') AND NOT contains(enterprise_name, chr(10))
QUALIFY row_number() OVER (
    PARTITION BY enterprise_key, delivery
    ORDER BY ingested_at DESC, batch_id DESC, source_offset DESC, run_id DESC,
             source_row_number DESC) = 1
