WITH lists AS (
    SELECT enterprise_key,
           list({'nic_code': nic_code, 'nic_description': nic_description} ORDER BY nic_code)
               AS codes
    FROM bridge_enterprise_activity
    GROUP BY ALL
)
SELECT enterprise_key, enterprise_name, communication_address, state_name, district_name, pincode,
       country, sme_flag, registration_date, coalesce(codes, []) AS activities
FROM dim_enterprise LEFT JOIN lists USING (enterprise_key)
