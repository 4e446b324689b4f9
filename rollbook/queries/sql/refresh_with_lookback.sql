WITH delivered AS (
    SELECT *, unnest(range(1 + (run_id >= '20260615')::INTEGER + (run_id >= '20260701')::INTEGER,
                           4))::INTEGER AS delivery
    FROM named_records
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY delivery, enterprise_key) AS sightings
    FROM delivered
    QUALIFY row_number() OVER (PARTITION BY delivery, enterprise_key ORDER BY recency DESC) = 1
),
lists AS (
    SELECT activities, list(nic_code) AS codes,
           list({'nic_code': nic_code, 'nic_description': nic_description} ORDER BY nic_code)
               AS described
    FROM activity_codes GROUP BY ALL
),
compared AS (
    SELECT *, lag(codes) OVER (PARTITION BY enterprise_key ORDER BY delivery) AS earlier_codes
    FROM winners LEFT JOIN lists USING (activities)
)
SELECT delivery, enterprise_key, enterprise_name, pincode, communication_address, run_id, batch_id,
       ingested_at, sightings, coalesce(described, []) AS activity_list,
       coalesce(len(earlier_codes) - len(list_intersect(earlier_codes, coalesce(codes, []))), 0)
           AS dropped_codes
FROM compared
