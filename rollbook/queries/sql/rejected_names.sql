SELECT run_id, batch_id, source_offset, source_row_number, source_file, state_name, enterprise_name,
       CASE WHEN enterprise_name IS NULL THEN 'NULL_NAME'
            WHEN enterprise_name = '' THEN 'BLANK'
            WHEN NOT regexp_matches(enterprise_name, '[A-Za-z]') THEN 'NO_LETTER'
            WHEN contains(enterprise_name, chr(10)) THEN 'LINE_FEED' END AS reason
FROM bronze_records
WHERE reason IS NOT NULL
