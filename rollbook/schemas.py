"""Source field names and schemas of the tables shared between jobs."""

# Record fields as named by the source, in batch file column order.
SOURCE_FIELDS = (
    "LG_ST_Code",
    "State",
    "LG_DT_Code",
    "District",
    "Pincode",
    "RegistrationDate",
    "EnterpriseName",
    "CommunicationAddress",
    "Activities",
)
# Extra header fields in compacted files, so each row can be traced to its source batch.
LINEAGE_FIELDS = ("__BATCH_ID", "__SOURCE_FILE", "__SOURCE_OFFSET")

# Raw table columns corresponding to SOURCE_FIELDS.
RECORD_COLUMNS = (
    "lg_st_code",
    "state_name",
    "lg_dt_code",
    "district_name",
    "pincode",
    "registration_date",
    "enterprise_name",
    "communication_address",
    "activities",
)
LINEAGE_COLUMNS = ("run_id", "source_state", "batch_id", "source_file", "source_offset")
RAW_COLUMNS = (*RECORD_COLUMNS, *LINEAGE_COLUMNS, "ingested_at")

RAW_RECORDS_SCHEMA = ", ".join(f"{column} string" for column in RECORD_COLUMNS) + (
    ", run_id string, source_state string, batch_id string, source_file string,"
    " source_offset bigint, ingested_at timestamp_ntz"
)
LOAD_LEDGER_SCHEMA = (
    "batch_id string, run_id string, source_state string, source_file string,"
    " source_offset bigint, expected_rows bigint, loaded_rows bigint, checksum string,"
    " load_status string, loaded_at timestamp_ntz, error_message string"
)
API_RESPONSES_SCHEMA = (
    "response_id bigint, run_id string, source_state string, page_offset bigint, page_limit int,"
    " attempt int, http_status int, fetched_at timestamp_ntz, body_text string"
)
STORED_FILES_SCHEMA = "file_uri string, modified_at timestamp_ntz, file_text string"
MANIFEST_LINES_SCHEMA = "line_id bigint, run_id string, line_text string"
CHECKPOINT_SAVES_SCHEMA = (
    "save_id bigint, run_id string, source_state string, body_text string"
)
LISTED_BATCHES_TYPE = (
    "array<struct<batch_id: string, batch_offset: bigint, record_count: bigint,"
    " checksum: string, source_file: string, source_uri: string>>"
)
COMPACTION_ENTRIES_SCHEMA = (
    "entry_id bigint, run_id string, record_type string, source_state string, batch_file string,"
    f" checksum string, record_count bigint, batches {LISTED_BATCHES_TYPE}"
)
KNOWN_STATES_SCHEMA = "state_name string"
SEARCH_REQUESTS_SCHEMA = (
    "request_id bigint, name_text string, state_name string, district_name string,"
    " nic_code string, page_no int, page_size int"
)

TABLE_SCHEMAS = {
    "raw_records": RAW_RECORDS_SCHEMA,
    "load_ledger": LOAD_LEDGER_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "stored_files": STORED_FILES_SCHEMA,
    "manifest_lines": MANIFEST_LINES_SCHEMA,
    "checkpoint_saves": CHECKPOINT_SAVES_SCHEMA,
    "compaction_entries": COMPACTION_ENTRIES_SCHEMA,
    "known_states": KNOWN_STATES_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
}
