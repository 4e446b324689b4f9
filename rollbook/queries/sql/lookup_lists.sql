WITH entries AS (
    SELECT 'states' AS list_name, '' AS parent, state_name AS entry, NULL AS description
    FROM dim_geography
    UNION SELECT 'districts', state_name, district_name, NULL FROM dim_geography
    UNION SELECT 'nic_codes', '', nic_code, nic_description FROM dim_nic_code
)
SELECT list_name, parent, entry,
       (row_number() OVER (PARTITION BY list_name, parent ORDER BY entry))::INTEGER AS entry_no,
       description
FROM entries
WHERE parent IS NOT NULL AND entry IS NOT NULL
