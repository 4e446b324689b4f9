SELECT run_id, try_strptime(run_id[:16], '%Y%m%dT%H%M%SZ') AS started_at,
       count(*) AS requested_states, count(*) FILTER (status = 'COMPLETED') AS completed_states,
       count(*) FILTER (status = 'FAILED') AS failed_states,
       coalesce(sum(total_records), 0)::BIGINT AS expected_records,
       sum(records_written)::BIGINT AS actual_records,
       CASE WHEN bool_or(status <> 'COMPLETED') THEN 'StateFailure'
            WHEN bool_or(total_records IS NULL) THEN 'MissingAPITotal'
            WHEN actual_records < expected_records THEN 'RecordCountMismatch'
            WHEN actual_records > expected_records THEN 'Growth' END AS reason,
       if(reason IS NULL OR reason = 'Growth', 'PASSED', 'FAILED') AS reconciliation_status,
       if(reconciliation_status = 'PASSED', 'COMPLETED', 'FAILED') AS run_status,
       coalesce(list(struct_pack(source_state, failure_reason, failure_stage, failure_detail,
                                 retry_count, http_status, failed_at) ORDER BY source_state)
                    FILTER (status = 'FAILED'), []) AS failures
FROM state_checkpoints
GROUP BY run_id
