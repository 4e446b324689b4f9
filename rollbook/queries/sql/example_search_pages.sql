-- The page that each of the three example searches asks for.
WITH found AS (
    SELECT 'name' AS kind, 2 AS asked, 20 AS size, * FROM dim_enterprise
    WHERE lower(enterprise_name) LIKE '%trade%'
    UNION ALL
    SELECT 'location', 500, 100, * FROM dim_enterprise
    WHERE state_name = 'MARVESHA' AND district_name = 'TOLIMBAR CITY'
    UNION ALL
    SELECT 'industry', 1, 50, * FROM dim_enterprise
    WHERE enterprise_key IN
        (SELECT enterprise_key FROM bridge_enterprise_activity WHERE nic_code = '52417')
),
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY kind) AS total,
           row_number() OVER (PARTITION BY kind ORDER BY enterprise_name, enterprise_key)
               AS result_no
    FROM found
)
SELECT kind, result_no, enterprise_key, enterprise_name, communication_address, state_name,
       district_name, pincode, registration_date, total, ceil(total / size)::BIGINT AS total_pages,
       least(asked, total_pages) AS page_no, page_no < total_pages AS has_next,
       page_no > 1 AS has_prev
FROM numbered
WHERE ceil(result_no / size) = page_no
