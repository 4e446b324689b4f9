-- Every valid request tried on every enterprise.
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY enterprise_name, enterprise_key)
           AS result_no,
       enterprise_key, enterprise_name, communication_address, e.state_name, e.district_name,
       pincode, registration_date
FROM judged_requests r JOIN enterprise_details e
  ON lower(enterprise_name) LIKE concat('%', lower(name_text), '%')
 AND coalesce(r.state_name, '') IN ('', e.state_name)
 AND coalesce(r.district_name, '') IN ('', e.district_name)
 AND (coalesce(r.nic_code, '') = ''
      OR list_contains(list_transform(activities, lambda a: a.nic_code), r.nic_code))
WHERE verdict = 'OK'
