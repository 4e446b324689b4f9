SELECT (row_number() OVER (ORDER BY count(*) DESC, nic_code))::INTEGER AS rank_no, nic_code,
       CASE WHEN d.nic_description <> '' THEN nic_code || ' — ' || d.nic_description
            ELSE nic_code END AS label,
       count(*) AS enterprises
FROM bridge_enterprise_activity JOIN dim_nic_code d USING (nic_code)
GROUP BY nic_code, d.nic_description
QUALIFY rank_no <= 10
