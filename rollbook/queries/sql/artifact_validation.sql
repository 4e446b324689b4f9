SELECT line_id, run_id, batch_id,
       CASE WHEN concat(batch_file) = '' THEN 'MissingBatchFile'
            WHEN concat(checksum) = '' THEN 'MissingChecksum'
            WHEN NOT starts_with(batch_file, 's3://') THEN 'InvalidS3Uri'
            WHEN split_part(batch_file, '/', 3) <> 'landing.invalid' THEN 'UnexpectedS3Bucket'
            WHEN rtrim(batch_file, '/') = 's3://landing.invalid' THEN 'MissingS3Object'
            WHEN file_uri IS NULL THEN 'S3ObjectNotFound'
            WHEN file_text = '' THEN 'S3ObjectEmpty'
            WHEN checksum <> sha256(file_text) THEN 'ChecksumMismatch'
            ELSE 'OK' END AS verdict
FROM manifest_entries LEFT JOIN stored_files ON file_uri = batch_file
WHERE lower(status) = 'success'
