SELECT row_number() OVER (ORDER BY enterprise_name, enterprise_key) AS row_no, enterprise_name,
       state_name, concat(district_name) AS district_name, concat(pincode) AS pincode,
       concat(communication_address) AS communication_address, country, '1' AS sme_flag,
       concat(registration_date) AS registration_date
FROM dim_enterprise
WHERE state_name = 'MARVESHA'
QUALIFY row_no <= 50000
