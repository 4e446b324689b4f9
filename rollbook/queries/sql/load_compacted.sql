SELECT entry_id, v.run_id,
       CASE WHEN verdict <> 'OK' THEN 'INVALID'
            WHEN bool_or(load_status = 'LOADED' AND NOT ledger_agrees) THEN 'LEDGER_MISMATCH'
            WHEN bool_or(load_status IN ('LOADED', 'LOADING') AND NOT is_present) THEN 'RAW_MISSING'
            WHEN bool_or(is_present AND NOT raw_agrees) THEN 'RAW_MISMATCH'
            WHEN bool_or(NOT is_present AND NOT file_agrees) THEN 'FAILED'
            ELSE 'LOADED' END AS outcome,
       if(outcome = 'LOADED', sum(if(is_present, 0, b.record_count)), 0)::BIGINT AS loaded_rows,
       if(outcome = 'LOADED', sum(if(is_present, b.record_count, 0)), 0)::BIGINT AS skipped_rows
FROM compaction_entry_validation v LEFT JOIN listing_checks USING (entry_id)
GROUP BY entry_id, v.run_id, verdict
