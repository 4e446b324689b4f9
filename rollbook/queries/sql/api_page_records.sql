WITH items AS (
    SELECT response_id, concat_ws('_', o.run_id, o.source_state, o.page_offset) AS batch_id,
           unnest(range(1, record_count + 1))::INTEGER AS record_no,
           unnest(json_extract(body_text, '$.records[*]')) AS item
    FROM api_response_outcomes o JOIN api_responses USING (response_id)
    WHERE outcome = 'ACCEPTED'
)
SELECT response_id, record_no, batch_id,
       concat(item ->> '$.LG_ST_Code') AS lg_st_code, concat(item ->> '$.State') AS state_name,
       concat(item ->> '$.LG_DT_Code') AS lg_dt_code,
       concat(item ->> '$.District') AS district_name,
       concat(item ->> '$.Pincode') AS pincode,
       concat(item ->> '$.RegistrationDate') AS registration_date,
       concat(item ->> '$.EnterpriseName') AS enterprise_name,
       concat(item ->> '$.CommunicationAddress') AS communication_address,
       concat(item ->> '$.Activities') AS activities
FROM items
