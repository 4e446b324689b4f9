SELECT run_id, source_state, total_records AS expected_records, records_written AS actual_records,
       records_written - total_records AS difference,
       CASE sign(difference) WHEN -1 THEN 'FAILED' WHEN 1 THEN 'PASSED_WITH_GROWTH'
                             WHEN 0 THEN 'PASSED' ELSE 'MISSING_API_TOTAL' END AS verdict
FROM state_checkpoints
