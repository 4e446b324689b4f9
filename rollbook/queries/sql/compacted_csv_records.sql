SELECT file_uri, f[1] AS lg_st_code, f[2] AS state_name, f[3] AS lg_dt_code, f[4] AS district_name,
       f[5] AS pincode, f[6] AS registration_date, f[7] AS enterprise_name,
       f[8] AS communication_address, f[9] AS activities, f[10] AS batch_id, f[11] AS source_file,
       CASE WHEN regexp_full_match(f[12], '\d{1,18}') THEN f[12]::BIGINT END AS source_offset
FROM csv_rows JOIN stored_file_inventory USING (file_uri)
WHERE file_kind = 'COMPACTED' AND row_no > 1
