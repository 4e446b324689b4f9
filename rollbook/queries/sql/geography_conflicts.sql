WITH counts AS (
    SELECT md5(concat(state_code, '|', district_code, '|', pincode)) AS geo_key, state_code,
           district_code, pincode, state_name, district_name, count(*) AS enterprises
    FROM silver_enterprises GROUP BY ALL
)
SELECT geo_key,
       (row_number() OVER (PARTITION BY geo_key ORDER BY enterprises DESC, state_name,
           district_name))::INTEGER
           AS rank_no,
       state_code, district_code, pincode, state_name, district_name,
       count(*) OVER (PARTITION BY geo_key) AS spellings, enterprises
FROM counts
QUALIFY spellings > 1
