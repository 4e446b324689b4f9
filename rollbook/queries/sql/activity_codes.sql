-- The codes in each distinct activities text.
WITH items AS (
    SELECT activities,
           unnest(CASE json_type(activities) WHEN 'ARRAY' THEN json_extract(activities, '$[*]')
                                             WHEN 'OBJECT' THEN json_extract(activities, '$.*') END)
               AS item
    FROM (SELECT DISTINCT activities FROM typed_records)
)
SELECT activities, item ->> '$.NIC5DigitId' AS nic_code,
       min(item ->> '$.Description') AS nic_description
FROM items
WHERE json_type(item) = 'OBJECT' AND nic_code IS NOT NULL
GROUP BY ALL
