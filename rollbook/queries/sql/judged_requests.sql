SELECT * EXCLUDE (page_no, page_size), coalesce(page_no, 1) AS asked,
       coalesce(page_size, 20) AS size,
       CASE WHEN length(name_text) < 2 OR length(name_text) > 200 OR length(state_name) > 100
              OR length(district_name) > 100 OR length(nic_code) > 10 OR asked < 1
              OR size NOT IN (10, 20, 50, 100) THEN 'BAD_PARAMETER'
            WHEN concat(name_text, state_name, district_name, nic_code) = '' THEN 'NO_FILTER'
            ELSE 'OK' END AS verdict
FROM search_requests
