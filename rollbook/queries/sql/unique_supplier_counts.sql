SELECT state_code, count(DISTINCT supplier_key) AS suppliers, count(*) AS registrations,
       count(DISTINCT supplier_key) FILTER (s.registrations > 1) AS repeat_suppliers,
       max(s.registrations) AS largest_supplier
FROM supplier_entities s JOIN folded_enterprises e ON e.enterprise_key = supplier_key
GROUP BY state_code
