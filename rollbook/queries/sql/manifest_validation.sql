SELECT line_id, run_id, batch_id,
       CASE WHEN NOT is_readable THEN 'MALFORMED'
            WHEN lower(status) IS DISTINCT FROM 'success' THEN 'NOT_SUCCESS'
            WHEN '' IN (concat(batch_id), concat(entry_run_id), concat(source_state),
                        concat(source_offset), concat(record_count), concat(batch_file),
                        concat(checksum)) THEN 'INCOMPLETE'
            WHEN entry_run_id <> run_id THEN 'WRONG_RUN'
            WHEN source_offset < 0
              OR batch_id <> concat_ws('_', run_id, source_state, source_offset) THEN 'BAD_ID'
            WHEN record_count < 1 THEN 'BAD_COUNT'
            WHEN NOT regexp_full_match(batch_file, '(?s)(s3|gs)://[^/]+/registry/raw/.+')
                THEN 'BAD_PATH'
            ELSE 'OK' END AS verdict,
       if(verdict = 'OK', regexp_replace(batch_file, '^..://[^/]+/', ''), NULL) AS source_path
FROM manifest_entries
