"""Tests for compacting and loading files on disk, with simulated crashes and file corruption."""

from datetime import datetime

import pytest

from rollbook.errors import InvalidRequest
from rollbook.ingest import compaction, files, ledger, manifests
from rollbook.plans import load
from rollbook.plans.compact import compact_run
from rollbook.plans.extract import extract
from rollbook.queries import jobs
from rollbook.schemas import RECORD_COLUMNS
from rollbook.sources.catalog import Catalog
from rollbook.sources.filesystem import Folder
from tests.support import (
    RUN_ID,
    SimulatedCrash,
    to_multiset,
    batch_uri,
    read_files_recursively,
    make_df,
    to_local_path,
    manifest_line,
    collect_as_dict,
    record,
    make_response,
    stop,
    make_stored_file,
    write_tables,
)

EDGE_CASE_TEXTS = [
    'a "quoted", name',
    "back\\",
    '\\"',
    "two\r\nlines\n",
    " padded ",
    "दुकान",
    "x" * 9000,
]
RECORDS = [record(text, communication_address=text) for text in EDGE_CASE_TEXTS]
LOAD_TIME = datetime(2026, 8, 20)


@pytest.fixture
def extracted(spark, zone):
    """Return a landing zone with ``RECORDS`` extracted into four batch files."""
    pages = [
        make_response(offset, offset, RECORDS[offset : offset + 2], len(RECORDS))
        for offset in range(0, 8, 2)
    ]
    extract(
        make_df(spark, "api_responses", pages),
        make_df(spark, "known_states", [("NORTH",)]),
        zone,
    )
    return zone


def list_csv_files(zone, pattern):
    return sorted(to_local_path(zone.folder.uri).rglob(pattern))


def test_compaction_preserves_rows_respects_max_rows_and_is_reused(extracted):
    files_before = read_files_recursively(extracted.folder.uri)
    batches_df = compact_run(extracted, RUN_ID, max_rows=3).batches
    assert to_multiset(batches_df, "chunk_no", "chunk_rows") == to_multiset(
        [(0, 2), (1, 2), (2, 3), (2, 3)]
    )
    assert files_before.items() <= read_files_recursively(extracted.folder.uri).items()

    files_df = extracted.stored_files(RUN_ID)
    expected = [
        (*row.values(), f"{RUN_ID}_NORTH_{index // 2 * 2}")
        for index, row in enumerate(RECORDS)
    ]
    assert to_multiset(
        files.parse_compacted_records(files_df), *RECORD_COLUMNS, "batch_id"
    ) == to_multiset(expected)
    assert files.parse_compacted_records(files_df, [f"{RUN_ID}_NORTH_6"]).count() == 1
    assert (
        files.parse_compacted_records(
            files_df, batches_df.filter("chunk_no = 2")
        ).count()
        == 3
    )
    entries_df = compaction.validate_entries(
        extracted.compaction_entries(RUN_ID), extracted.layout
    )
    assert to_multiset(entries_df, "verdict") == {("OK",): 3}

    mtimes_before = [
        path.stat().st_mtime_ns for path in list_csv_files(extracted, "*.csv")
    ]
    rerun = compact_run(extracted, RUN_ID, max_rows=3)
    assert to_multiset(rerun.batches, "outcome", "chunk_no") == {("REUSED", None): 4}
    assert to_multiset(rerun.runs, "run_status") == {("COMPLETED",): 1}
    assert [
        path.stat().st_mtime_ns for path in list_csv_files(extracted, "*.csv")
    ] == mtimes_before


def test_reused_compaction_does_not_read_batch_files(extracted, monkeypatch):
    compact_run(extracted, RUN_ID)
    original_stored_files = extracted.stored_files

    def fail_on_batch_read(run_id, names):
        text_expr = "if(contains(file_uri, '/batch_'), raise_error('a batch file was read'), file_text)"
        return original_stored_files(run_id, names).selectExpr(
            "file_uri", f"{text_expr} AS file_text"
        )

    monkeypatch.setattr(extracted, "stored_files", fail_on_batch_read)
    assert to_multiset(compact_run(extracted, RUN_ID).batches, "outcome") == {
        ("REUSED",): 4
    }


def test_rerun_on_input_tables_reuses_compacted_files(spark, tmp_path):
    file = make_stored_file(batch_uri(0), RECORDS[:2])
    tables = {"stored_files": [file], "manifest_lines": [manifest_line(1, 0, 2, file)]}
    args = spark, write_tables(tmp_path, **tables), str(tmp_path / "output"), RUN_ID
    assert [jobs.compact_run(*args).first().outcome for _ in "12"] == [
        "COMPACTED",
        "REUSED",
    ]


def test_rebuild_replaces_manifest_atomically_and_corrupt_batch_fails_run(
    extracted, monkeypatch
):
    compact_run(extracted, RUN_ID, max_rows=3)
    list_csv_files(extracted, "compacted_*")[0].write_text("damaged")
    list_csv_files(extracted, "batch_6.csv")[0].write_text("damaged")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "create_text", stop)
        compact_run(extracted, RUN_ID)
    assert extracted.compaction_entries(RUN_ID).count() == 3

    rebuilt = compact_run(extracted, RUN_ID)
    assert to_multiset(rebuilt.batches, "outcome") == {
        ("COMPACTED",): 3,
        ("CHECKSUM_MISMATCH",): 1,
    }
    assert to_multiset(rebuilt.runs, "refused_batches", "run_status") == to_multiset(
        [(1, "FAILED")]
    )
    assert to_multiset(
        extracted.compaction_entries(RUN_ID), "record_count"
    ) == to_multiset([(6,)])
    assert files.find_invalid_headers(extracted.stored_files(RUN_ID)).count() == 2


@pytest.mark.parametrize("kind", ["BATCH", "COMPACTED"])
def test_run_is_loaded_exactly_once_after_crash(extracted, catalog, kind, monkeypatch):
    if kind == "COMPACTED":
        compact_run(extracted, RUN_ID, max_rows=4)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Catalog, "publish", stop)
        load.load_run(extracted, catalog, RUN_ID)
    assert load.RAW_TABLE not in catalog and load.LEDGER_TABLE not in catalog

    summary_columns = (
        "manifest_kind",
        "loaded_rows",
        "skipped_rows",
        "raw_rows",
        "run_status",
    )
    summary_df = load.load_run(extracted, catalog, RUN_ID, LOAD_TIME)
    assert to_multiset(summary_df, *summary_columns) == to_multiset(
        [(kind, 7, 0, 7, "COMPLETED")]
    )
    assert to_multiset(
        load.load_run(extracted, catalog, RUN_ID), *summary_columns
    ) == to_multiset([(kind, 0, 7, 7, "COMPLETED")])

    raw_df = catalog.read(load.RAW_TABLE)
    ledger_df = catalog.read(load.LEDGER_TABLE)
    assert to_multiset(raw_df, *RECORD_COLUMNS, "ingested_at") == to_multiset(
        (*row.values(), LOAD_TIME) for row in RECORDS
    )
    batches_df = manifests.batches(extracted.manifest_lines(RUN_ID), extracted.layout)
    assert to_multiset(
        ledger.reconcile_batches(batches_df, ledger_df, raw_df), "verdict"
    ) == {("OK",): 4}


def test_failed_file_loads_no_rows_and_retry_clears_error_message(extracted, catalog):
    compact_run(extracted, RUN_ID, max_rows=4)
    compacted_file = list_csv_files(extracted, "compacted_*")[0]
    original_bytes = compacted_file.read_bytes()
    compacted_file.write_bytes(original_bytes.removesuffix(b"2\r\n") + b"9\r\n")

    summary_df = load.load_run(extracted, catalog, RUN_ID)
    assert to_multiset(
        summary_df, "refused_units", "raw_rows", "run_status"
    ) == to_multiset([(1, 3, "FAILED")])
    failed_df = catalog.read(load.LEDGER_TABLE).filter(
        "load_status = 'FAILED' AND error_message IS NOT NULL"
    )
    assert collect_as_dict(failed_df, "source_offset", "loaded_rows") == {0: 0, 2: 0}

    compacted_file.write_bytes(original_bytes)
    assert to_multiset(
        load.load_run(extracted, catalog, RUN_ID, LOAD_TIME), "raw_rows"
    ) == to_multiset([(7,)])
    ledger_rows = to_multiset(
        catalog.read(load.LEDGER_TABLE), "load_status", "loaded_at", "error_message"
    )
    assert ledger_rows == {("LOADED", LOAD_TIME, None): 4}


def test_load_is_idempotent_on_edge_case_tables(spark, tables, tmp_path):
    row_counts_by_run = collect_as_dict(
        jobs.load_run(spark, tables, str(tmp_path)), "run_id", "raw_rows"
    )
    rerun_df = jobs.load_run(spark, tables, str(tmp_path))
    assert to_multiset(rerun_df, "run_id", "raw_rows", "loaded_rows") == to_multiset(
        (*run, 0) for run in row_counts_by_run.items()
    )


def test_loads_single_run_by_id(spark, tables):
    largest_run = jobs.load_run(spark, tables).orderBy("loaded_rows").collect()[-1]
    assert largest_run.loaded_rows > 0
    assert jobs.load_run(spark, tables, run_id=largest_run.run_id).collect() == [
        largest_run
    ]


@pytest.mark.parametrize("run_id", [None, "", "no such run"])
def test_load_and_compaction_require_run_id_with_manifest(zone, catalog, run_id):
    with pytest.raises(InvalidRequest):
        load.load_run(zone, catalog, run_id)
    with pytest.raises(InvalidRequest):
        compact_run(zone, run_id)
