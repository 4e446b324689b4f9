SELECT (SELECT count(*) FROM dim_enterprise) AS total_enterprises,
       count(DISTINCT state_name) AS total_states, count(DISTINCT district_name) AS total_districts,
       (SELECT count(*) FROM dim_nic_code) AS total_industries
FROM dim_geography
