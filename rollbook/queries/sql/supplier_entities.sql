WITH RECURSIVE links AS (
    SELECT a.enterprise_key AS a, b.enterprise_key AS b
    FROM folded_enterprises a JOIN folded_enterprises b USING (pincode, name)
    WHERE length(name) >= 8
    UNION
    SELECT a.enterprise_key, b.enterprise_key
    FROM folded_enterprises a JOIN folded_enterprises b USING (pincode, address)
    WHERE length(address) >= 15
),
reach AS (
    SELECT enterprise_key, enterprise_key AS origin FROM folded_enterprises
    UNION
    SELECT b, origin FROM reach JOIN links ON a = enterprise_key WHERE origin < b
),
suppliers AS (SELECT enterprise_key, min(origin) AS supplier_key FROM reach GROUP BY ALL)
SELECT enterprise_key, supplier_key, count(*) OVER w AS registrations,
       min(registration_date) OVER w AS first_registered
FROM suppliers JOIN folded_enterprises USING (enterprise_key)
WINDOW w AS (PARTITION BY supplier_key)
