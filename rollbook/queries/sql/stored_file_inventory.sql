WITH layouts AS (
    SELECT file_uri, count(*) - 1 AS row_count, arg_min(f, row_no) AS header,
           ['LG_ST_Code', 'State', 'LG_DT_Code', 'District', 'Pincode', 'RegistrationDate',
            'EnterpriseName', 'CommunicationAddress', 'Activities'] AS fields
    FROM csv_rows GROUP BY file_uri
)
SELECT file_uri,
       [x[8:] FOR x IN string_split(file_uri, '/')[:-2] IF starts_with(x, 'run_id=')][1] AS run_id,
       [x[7:] FOR x IN string_split(file_uri, '/')[:-2] IF starts_with(x, 'state=')][1]
           AS source_state,
       strlen(file_text) AS size_bytes, sha256(file_text) AS sha256,
       CASE WHEN header IS NULL THEN 'EMPTY'
            WHEN header = fields THEN 'BATCH'
            WHEN header = fields || ['__BATCH_ID', '__SOURCE_FILE', '__SOURCE_OFFSET']
                THEN 'COMPACTED'
            ELSE 'OTHER' END AS file_kind,
       coalesce(row_count, 0) AS row_count
FROM stored_files LEFT JOIN layouts USING (file_uri)
