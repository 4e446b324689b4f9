WITH sizes AS (SELECT state_name, count(*) AS size FROM dim_enterprise GROUP BY ALL)
SELECT state_name, nic_code,
       (row_number() OVER (PARTITION BY state_name ORDER BY count(*) DESC, nic_code))::INTEGER
           AS rank_no,
       d.nic_description, count(*) AS enterprises, count(*) / size AS share
FROM dim_enterprise
JOIN sizes USING (state_name)
JOIN bridge_enterprise_activity USING (enterprise_key)
JOIN dim_nic_code d USING (nic_code)
GROUP BY state_name, nic_code, d.nic_description, size
QUALIFY rank_no <= 10
