WITH snapshots AS (
    SELECT source_state, run_id, enterprise_key,
           arg_max((pincode, communication_address, activities), recency) AS content
    FROM named_records GROUP BY ALL
),
runs AS (
    SELECT source_state, run_id,
           lag(run_id) OVER (PARTITION BY source_state ORDER BY run_id) AS previous_run_id
    FROM raw_records GROUP BY source_state, run_id
    QUALIFY previous_run_id IS NOT NULL
),
earlier AS (
    SELECT r.source_state, r.run_id, enterprise_key, content AS earlier_content
    FROM runs r JOIN snapshots s ON s.source_state = r.source_state AND s.run_id = previous_run_id
),
compared AS (SELECT * FROM snapshots FULL JOIN earlier USING (source_state, run_id, enterprise_key))
SELECT source_state, run_id, previous_run_id,
       count(enterprise_key) FILTER (earlier_content IS NULL) AS added,
       count(enterprise_key) FILTER (content IS NULL) AS removed,
       count(*) FILTER (content <> earlier_content) AS changed,
       count(*) FILTER (content = earlier_content) AS unchanged
FROM runs LEFT JOIN compared USING (source_state, run_id)
GROUP BY ALL
