WITH latest AS (
    SELECT run_id, source_state, arg_max(body_text, save_id) AS body_text
    FROM checkpoint_saves GROUP BY ALL
),
parsed AS (
    SELECT *, CASE WHEN json_valid(body_text) THEN body_text END AS body,
           [if(json_type(body, p) = 'VARCHAR', body ->> p, NULL)
            FOR p IN ['$.status', '$.failure_reason', '$.failure_stage', '$.failure_detail',
                      '$.failed_at']] AS t,
           [if(json_type(body, p) LIKE '%BIGINT', TRY_CAST(body ->> p AS BIGINT), NULL)
            FOR p IN ['$.total_records', '$.records_written', '$.last_completed_offset',
                      '$.retry_count', '$.http_status']] AS n
    FROM latest
)
SELECT run_id, source_state, coalesce(json_type(body) = 'OBJECT', false) AS is_readable,
       coalesce(t[1], 'NOT_STARTED') AS status, n[1] AS total_records,
       coalesce(n[2], 0) AS records_written, coalesce(n[3], 0) AS last_completed_offset,
       t[2] AS failure_reason, t[3] AS failure_stage, t[4] AS failure_detail,
       TRY_CAST(n[4] AS INTEGER) AS retry_count, TRY_CAST(n[5] AS INTEGER) AS http_status,
       t[5] AS failed_at
FROM parsed
