WITH seen AS (
    SELECT 'requested' AS origin, source_state AS state_name FROM api_responses
    UNION ALL SELECT 'loaded', source_state FROM raw_records
    UNION ALL SELECT 'record', trim(state_name, ' ') FROM raw_records
)
SELECT *, count(*) AS row_count
FROM seen ANTI JOIN known_states USING (state_name)
WHERE state_name IS NOT NULL
GROUP BY ALL
