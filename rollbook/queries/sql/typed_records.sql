-- Raw rows with their typed columns; row_order is what numbers them within a batch.
WITH numbers AS (
    SELECT *,
           list_transform([lg_st_code, lg_dt_code, pincode], lambda x:
               CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    THEN TRY_CAST(round(TRY_CAST(x AS DECIMAL(38, 25))) AS INTEGER) END) AS n
    FROM raw_records
)
SELECT n[1] AS state_code, trim(state_name, ' ') AS state_name,
       n[2] AS district_code, trim(district_name, ' ') AS district_name,
       lpad(n[3]::VARCHAR, 6, '0') AS pincode,
       CASE WHEN regexp_full_match(r.registration_date, ' *\d{1,2}/\d{1,2}/\d{4} *')
             AND r.registration_date NOT LIKE '%/0000%'
            THEN try_strptime(trim(r.registration_date, ' '), '%d/%m/%Y')::DATE
       END AS registration_date,
       trim(enterprise_name, ' ') AS enterprise_name,
       trim(communication_address, ' ') AS communication_address,
       CASE WHEN json_valid(r.activities) THEN r.activities END AS activities,
       run_id, batch_id, source_file, source_offset, ingested_at, source_state,
       {'state': r.lg_st_code, 'state_name': r.state_name, 'district': r.lg_dt_code,
        'district_name': r.district_name, 'pincode': r.pincode, 'day': r.registration_date,
        'name': r.enterprise_name, 'address': r.communication_address, 'activities': r.activities,
        'ingested_at': r.ingested_at, 'source_file': r.source_file} AS row_order
FROM numbers r
