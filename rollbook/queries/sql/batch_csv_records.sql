SELECT file_uri, f[1] AS lg_st_code, f[2] AS state_name, f[3] AS lg_dt_code, f[4] AS district_name,
       f[5] AS pincode, f[6] AS registration_date, f[7] AS enterprise_name,
       f[8] AS communication_address, f[9] AS activities
FROM csv_rows JOIN stored_file_inventory USING (file_uri)
WHERE file_kind = 'BATCH' AND row_no > 1
