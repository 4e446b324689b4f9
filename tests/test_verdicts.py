"""One hand-written test case per validation verdict. Corrupt files and pages are synthetic."""

from rollbook.queries import ingest, jobs
from tests.support import (
    RUN_ID,
    to_multiset,
    batch_uri,
    collect_as_dict,
    record,
    make_response,
    make_stored_file,
    write_tables,
)
from tests.written_runs import RunBuilder, build_run_tables


def test_api_response_outcomes(spark, tmp_path):
    page_records = [record("ONE"), record("TWO")]
    cases = [
        ("REQUEST_FAILED", {"http_status": None}),
        ("RATE_LIMITED", {"http_status": 429}),
        ("HTTP_5XX", {"http_status": 503}),
        ("HTTP_CLIENT_ERROR", {"http_status": 404}),
        ("INVALID_API_RESPONSE", {"body_text": "<html>"}),
        ("INVALID_API_RESPONSE", {"body_text": '{"status": "ok", "records": ['}),
        ("API_RESPONSE_ERROR", {"body_text": '{"status": "error"}'}),
        ("SHORT_PAGE", {"page_limit": 3}),
        ("ACCEPTED", {}),
        ("REPEAT", {}),
        ("ACCEPTED", {"page_limit": 3, "page_offset": 7}),
    ]
    responses = [
        make_response(response_id, 0, page_records, 9, **overrides)
        for response_id, (_, overrides) in enumerate(cases)
    ]
    actual_df = ingest.api_response_outcomes(
        spark, write_tables(tmp_path, api_responses=responses)
    )
    assert collect_as_dict(actual_df, "response_id", "outcome") == dict(
        enumerate(outcome for outcome, _ in cases)
    )


def test_batch_reconciliation_verdicts(spark, tmp_path):
    # Each case lists the verdict, then overrides for the manifest, each raw load and the ledger.
    # None or an empty list means the batch is missing from that source.
    cases = [
        ("NOT_IN_MANIFEST", None, [{}], {}),
        ("BAD_MANIFEST", {"record_count": 0}, [{}], {}),
        ("RAW_MISSING", {}, [], {"load_status": "LOADING"}),
        ("PENDING", {}, [], {"load_status": "FAILED"}),
        ("COUNT_MISMATCH", {}, [{}, {}], {}),
        ("LINEAGE_MISMATCH", {}, [{"source_file": "other.csv"}], {}),
        ("LEDGER_BEHIND", {}, [{}], None),
        ("LEDGER_MISMATCH", {}, [{}], {"checksum": "other"}),
        ("OK", {}, [{}], {}),
    ]
    run = RunBuilder(RUN_ID)
    for offset, (_, manifest_overrides, raw_loads, ledger_overrides) in enumerate(
        cases
    ):
        if manifest_overrides is not None:
            run.batch(offset, **manifest_overrides)
        for raw_overrides in raw_loads:
            run.load(offset, **raw_overrides)
        if ledger_overrides is not None:
            run.book(offset, **ledger_overrides)
    actual_df = ingest.batch_reconciliation(
        spark, write_tables(tmp_path, **build_run_tables(run))
    )
    expected = {
        f"{RUN_ID}_NORTH_{offset}": case[0] for offset, case in enumerate(cases)
    }
    assert collect_as_dict(actual_df, "batch_id", "verdict") == expected


def test_compaction_entry_validation_verdicts(spark, tmp_path):
    # Each verdict maps to overrides for the compaction entry and for its single batch.
    cases = {
        "OK": ({}, {}),
        "INVALID_RECORD": ({"source_state": ""}, {}),
        "INCOMPLETE_BATCH": ({}, {"checksum": None}),
        "COUNT_MISMATCH": ({"record_count": 3}, {}),
        "MISSING_CHECKSUM": ({"checksum": ""}, {}),
        "BAD_PATH": ({"batch_file": batch_uri(0, "SOUTH")}, {}),
        "DUPLICATE_BATCH": ({}, {"batch_id": f"{RUN_ID}_NORTH_0"}),
        "BAD_BATCH": ({}, {"batch_offset": -1}),
        "BAD_SOURCE_PATH": ({}, {"source_file": "elsewhere.csv"}),
    }
    run = RunBuilder(RUN_ID)
    for offset, (entry_overrides, batch_overrides) in enumerate(cases.values()):
        run.compact(
            offset, batches=[run.listing(offset) | batch_overrides], **entry_overrides
        )
    actual_df = ingest.compaction_entry_validation(
        spark, write_tables(tmp_path, **build_run_tables(run))
    )
    assert collect_as_dict(actual_df, "entry_id", "verdict") == dict(enumerate(cases))


def test_load_compacted_outcomes(spark, tmp_path):
    run = RunBuilder(RUN_ID)
    run.compact(0, 1, record_count=5)
    for start_offset in (10, 20, 30, 40, 50):
        run.compact(start_offset, start_offset + 1)
    run.load(10)
    run.book(10, loaded_rows=1)
    run.book(20)
    run.load(30, source_offset=99)
    run.tables["stored_files"][4]["file_text"] = ""
    run.load(50)
    run.book(50, load_status="FAILED")
    actual_df = jobs.load_compacted(
        spark, write_tables(tmp_path, **build_run_tables(run))
    )
    failure_outcomes = [
        "INVALID",
        "LEDGER_MISMATCH",
        "RAW_MISSING",
        "RAW_MISMATCH",
        "FAILED",
    ]
    expected = [
        *(
            (entry_id, outcome, 0, 0)
            for entry_id, outcome in enumerate(failure_outcomes)
        ),
        (5, "LOADED", 2, 2),
    ]
    assert to_multiset(actual_df.drop("run_id")) == to_multiset(expected)


def test_unreadable_files_report_includes_actual_header(spark, tmp_path):
    text_by_uri = {
        "empty": "",
        "mark": "﻿\r\n",
        "swapped": "﻿State,LG_ST_Code\r\n1,2\r\n",
    }
    files = [
        make_stored_file(uri, []) | {"file_text": text}
        for uri, text in text_by_uri.items()
    ]
    input_dir = write_tables(
        tmp_path, stored_files=[*files, make_stored_file(batch_uri(0), [])]
    )
    assert to_multiset(ingest.unreadable_files(spark, input_dir)) == to_multiset(
        [
            ("empty", "EMPTY", ""),
            ("mark", "EMPTY", ""),
            ("swapped", "OTHER", "State,LG_ST_Code"),
        ]
    )
