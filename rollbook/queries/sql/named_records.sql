-- Typed rows with a valid name. Among those of one enterprise the greatest recency wins.
SELECT md5(concat(enterprise_name, '|', state_code, '|', district_code, '|', registration_date))
           AS enterprise_key,
       *, (ingested_at, batch_id, source_offset, run_id, row_order) AS recency
FROM typed_records
WHERE regexp_matches(enterprise_name, '[A-Za-z]') AND NOT contains(enterprise_name, chr(10))
