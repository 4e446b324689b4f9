"""Tests for extracting API pages and resuming interrupted runs. File corruption is simulated."""

import json

import pytest

from rollbook.errors import IntegrityError, InvalidRequest
from rollbook.ingest import checkpoints, manifests
from rollbook.ingest.pages import STATE_KEY, find_missing_ranges
from rollbook.plans import extract
from rollbook.queries import jobs
from rollbook.queries.ingest import refetch_ranges
from rollbook.schemas import RECORD_COLUMNS, SOURCE_FIELDS
from rollbook.sources.landing import LandingZone, read_page_files
from tests.support import (
    RUN_ID,
    STORE_URI,
    SimulatedCrash,
    to_multiset,
    batch_uri,
    connect_duckdb,
    query_expected_rows,
    read_files_recursively,
    make_df,
    to_local_path,
    manifest_line,
    collect_as_dict,
    read_csv,
    record,
    make_response,
    sha256,
    stop,
    make_stored_file,
)

TWO = [record("ONE"), record("TWO")]
RESPONSES = [
    make_response(1, 0, TWO, 3, http_status=429),
    make_response(2, 0, TWO, 3),
    make_response(3, 2, TWO[:1], 3),
    make_response(4, 0, TWO, 4, source_state="SOUTH"),
    make_response(5, 2, TWO, 4, source_state="SOUTH", http_status=503, attempt=3),
    make_response(6, 0, TWO, 2, source_state="South"),
]


@pytest.fixture
def landed(spark):
    known_states_df = make_df(spark, "known_states", [("NORTH",), ("SOUTH",)])
    return make_df(spark, "api_responses", RESPONSES), known_states_df


def run_folder(zone):
    return to_local_path(zone.folder.uri) / "runs" / f"run_id={RUN_ID}"


def test_batch_files_contain_accepted_records_and_rerun_is_idempotent(
    spark, tables, tmp_path
):
    batches_df = jobs.extract_run(spark, tables, str(tmp_path))
    connection = connect_duckdb(tables)
    assert to_multiset(
        batches_df.drop("batch_file", "checksum")
    ) == query_expected_rows(connection, "extracted_batches")

    stored_rows = []
    for batch in batches_df.collect():
        text = to_local_path(batch.batch_file).read_bytes().decode()
        header, *rows = read_csv(text)
        assert (text[0], tuple(header)) == ("\N{BYTE ORDER MARK}", SOURCE_FIELDS)
        assert (len(rows), sha256(text)) == (batch.record_count, batch.checksum)
        stored_rows += [(batch.batch_id, *row) for row in rows]
    assert not to_multiset(stored_rows) - query_expected_rows(
        connection, "api_page_records", "batch_id", *RECORD_COLUMNS
    )

    files_before = read_files_recursively(str(tmp_path))
    assert to_multiset(jobs.extract_run(spark, tables, str(tmp_path))) == to_multiset(
        batches_df
    )
    files_after = read_files_recursively(str(tmp_path))
    assert files_after.keys() == files_before.keys()
    assert all(
        files_after[path] == files_before[path]
        for path in files_after
        if path.suffix != ".json"
    )


def test_extract_writes_manifest_checkpoints_summary_and_rejected_responses(
    landed, zone
):
    extract.extract(*landed, zone, RUN_ID)

    manifest_df = manifests.validate_manifest(
        manifests.entries(zone.manifest_lines(RUN_ID), strict=True), zone.layout
    )
    assert to_multiset(
        manifest_df, "source_state", "source_offset", "record_count", "verdict"
    ) == to_multiset(
        [("NORTH", 0, 2, "OK"), ("NORTH", 2, 1, "OK"), ("SOUTH", 0, 2, "OK")]
    )
    checkpoints_df = checkpoints.get_latest_checkpoints(zone.checkpoint_saves(RUN_ID))
    assert to_multiset(
        checkpoints_df,
        "source_state",
        "status",
        "total_records",
        "last_completed_offset",
    ) == to_multiset([("NORTH", "COMPLETED", 3, 3), ("SOUTH", "FAILED", 4, 2)])
    summary = zone.run_summaries(RUN_ID).first()
    (failure,) = summary["failures"]
    assert (summary["started_at"], summary["run_status"]) == (
        "2026-08-01T00:00:00+00:00",
        "FAILED",
    )
    assert (failure["state"], failure["failure_reason"]) == ("SOUTH", "HTTP_5XX")
    assert (failure["retry_count"], failure["http_status"]) == ("2", "503")
    rejected_files = sorted((run_folder(zone) / "refused_responses").iterdir())
    reasons = [json.loads(file.read_text())["outcome"] for file in rejected_files]
    assert reasons == ["RATE_LIMITED", "HTTP_5XX", "UNKNOWN_STATE"]


def test_extracts_from_page_files(spark, landed, zone, tmp_path):
    for name, page in [
        ("0/a", RESPONSES[1]),
        ("0/b", RESPONSES[1]),
        ("2/a", RESPONSES[2]),
    ]:
        path = tmp_path / f"pages/run_id={RUN_ID}/state=NORTH/offset={name}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(page["body_text"])
    responses_df = read_page_files(spark, str(tmp_path / "pages"), page_limit=2)
    batches_df = extract.extract(responses_df, landed[1], zone).batches
    assert collect_as_dict(batches_df, "source_offset", "state_status") == {
        0: "COMPLETED",
        2: "COMPLETED",
    }


def test_known_states_can_be_extracted_individually(landed, zone):
    batches_df = extract.extract(*landed, zone, RUN_ID, "SOUTH").batches
    assert to_multiset(batches_df, "source_state") == to_multiset([("SOUTH",)])
    summary_df = extract.extract(*landed, zone, RUN_ID, "NORTH").runs
    assert to_multiset(
        summary_df, "requested_states", "completed_states"
    ) == to_multiset([(2, 1)])
    for run_id, state in [(RUN_ID, "South"), ("another run", None)]:
        with pytest.raises(InvalidRequest):
            extract.extract(*landed, zone, run_id, state)


def test_restart_adds_valid_files_to_manifest_without_overwriting_invalid_files(
    landed, zone, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(LandingZone, "append_manifest", stop)
        extract.extract(*landed, zone)
    assert zone.checkpoint_saves().isEmpty()
    north_file, _, south_file = sorted(to_local_path(zone.folder.uri).rglob("*.csv"))
    south_file.write_text("someone else's file")
    assert extract.extract(*landed, zone).batches.count() == 2

    north_file.write_text("altered after it was listed")
    assert to_multiset(
        extract.extract(*landed, zone).batches, "source_offset"
    ) == to_multiset([(2,)])
    checkpoints_df = checkpoints.get_latest_checkpoints(zone.checkpoint_saves())
    assert collect_as_dict(checkpoints_df, "source_state", "failure_reason") == {
        "NORTH": "BATCH_ARTIFACT_INVALID",
        "SOUTH": "ORPHAN_BATCH_ARTIFACT",
    }
    assert north_file.read_text() == "altered after it was listed"
    assert south_file.read_text() == "someone else's file"
    assert zone.manifest_lines().count() == 2


def test_restart_modifies_only_directories_with_missing_batches(landed, zone):
    initial_batches = to_multiset(extract.extract(*landed, zone).batches)
    north_dir, south_dir = sorted(to_local_path(zone.folder.uri).rglob("batches"))
    (south_dir / "batch_0.csv").unlink()
    mtime_before = north_dir.stat().st_mtime_ns
    assert to_multiset(extract.extract(*landed, zone).batches) == initial_batches
    assert north_dir.stat().st_mtime_ns == mtime_before
    assert (south_dir / "batch_0.csv").exists()


def test_missing_ranges_use_page_coverage_and_max_reported_total(spark):
    pages_by_state = {
        "TOTAL LOST": [(0, 2, 10, 200), (2, 2, None, 200), (4, 2, 10, 500)],
        "NESTED": [(0, 6, 8, 200), (1, 2, 8, 200), (6, 2, 8, 200)],
        "HOLES": [(2, 2, 9, 200), (6, 2, 11, 200)],
        "PAST THE END": [(0, 2, 2, 200), (50, 0, 2, 200)],
        "SILENT": [(0, 2, 4, 429)],
    }
    pages = [
        (state, *page)
        for state, state_pages in pages_by_state.items()
        for page in state_pages
    ]
    responses = [
        make_response(
            response_id,
            offset,
            TWO[:1] * count,
            total,
            source_state=state,
            http_status=status,
        )
        for response_id, (state, offset, count, total, status) in enumerate(pages)
    ]
    assert to_multiset(
        find_missing_ranges(make_df(spark, "api_responses", responses)).drop("run_id")
    ) == to_multiset(
        [
            ("TOTAL LOST", "TAIL", 4, 10),
            *[("HOLES", "GAP", 0, 2), ("HOLES", "GAP", 4, 6), ("HOLES", "TAIL", 8, 11)],
            ("SILENT", "NO_PAGE", 0, None),
        ]
    )


def test_every_failed_state_has_refetch_range(spark, tables):
    failed_df = jobs.extract_run(spark, tables).filter("state_status = 'FAILED'")
    failed_keys, refetch_keys = (
        to_multiset(df, *STATE_KEY).keys()
        for df in (failed_df, refetch_ranges(spark, tables))
    )
    assert failed_keys and failed_keys <= refetch_keys


def test_resume_from_landing_zone_starts_at_first_missing_page(spark, landed, zone):
    pages = [make_response(offset, offset, TWO, 8) for offset in (0, 4, 6)]
    extract.extract(make_df(spark, "api_responses", pages), landed[1], zone)
    assert to_multiset(
        extract.resume_run(zone, RUN_ID), "outcome", "next_offset"
    ) == to_multiset([("FETCH", 2)])


def test_resume_recovers_batches_until_gap_error_or_completion(
    spark, zone, any_group_size
):
    files, lines, checkpoint_rows = [], [], []

    def add_state(
        name, batches, total=None, status="IN_PROGRESS", start=0, **last_entry_overrides
    ):
        checkpoint = {
            "status": status,
            "total_records": total,
            "last_completed_offset": start,
        }
        checkpoint_rows.append(
            (len(checkpoint_rows), RUN_ID, name, json.dumps(checkpoint))
        )
        for offset, count in batches:
            file = make_stored_file(batch_uri(len(files), name), TWO)
            overrides = last_entry_overrides if (offset, count) == batches[-1] else {}
            files.append(file)
            lines.append(
                manifest_line(len(lines), offset, count, file, name, **overrides)
            )

    add_state("LONG", [(offset, 2) for offset in range(0, 40, 2)] + [(42, 2)], start=4)
    add_state("JUMP_S", [(0, 4), (0, 2), (2, 1), (4, 2), ("06", 2)])
    add_state("ENOUGH", [(0, 2), (2, 2), (4, 2)], total=3, status="FAILED")
    add_state("ALTERED", [(0, 2), (2, 2)], checksum="f" * 64)
    add_state("EMPTY", [(0, 2), (2, 0)])
    add_state("DONE", [(0, 2)], status="COMPLETED")
    add_state("FRESH", [])
    inputs = {
        "checkpoint_saves": checkpoint_rows,
        "manifest_lines": lines,
        "stored_files": files,
    }
    resumed = extract.resume(
        *(make_df(spark, *table) for table in inputs.items()), STORE_URI, zone
    )

    assert to_multiset(resumed.points.drop("run_id")) == to_multiset(
        [
            ("LONG", "FETCH", 40, 36, 18, None),
            ("JUMP_S", "FETCH", 6, 6, 2, None),
            ("ENOUGH", "COMPLETED", 4, 4, 2, None),
            ("ALTERED", "BATCH_ARTIFACT_INVALID", 2, 2, 1, "ChecksumMismatch"),
            ("EMPTY", "INVALID_COUNT", 2, 2, 1, None),
            ("DONE", "SKIP", 0, 0, 0, None),
            ("FRESH", "FETCH", 0, 0, 0, None),
        ]
    )
    latest_by_state = {
        row.source_state: row
        for row in checkpoints.get_latest_checkpoints(zone.checkpoint_saves()).collect()
    }
    assert (
        latest_by_state["LONG"].status,
        latest_by_state["LONG"].last_completed_offset,
    ) == ("IN_PROGRESS", 40)
    assert (
        latest_by_state["EMPTY"].status,
        latest_by_state["EMPTY"].failure_reason,
    ) == ("FAILED", "INVALID_COUNT")
    assert latest_by_state["ENOUGH"].status == "COMPLETED"


def test_run_reconciliation_reports_most_severe_reason(spark, zone):
    states_by_reason = {
        "StateFailure": [("COMPLETED", None, 5), ("FAILED", 5, 5)],
        "MissingAPITotal": [("COMPLETED", None, 5), ("COMPLETED", 9, 1)],
        "RecordCountMismatch": [("COMPLETED", 100, 100), ("COMPLETED", 200, 199)],
        "Growth": [("COMPLETED", 5, 4), ("COMPLETED", 5, 7)],
        None: [("COMPLETED", 100, 100), ("COMPLETED", 200, 200)],
    }
    checkpoint_rows = [
        (
            1,
            str(reason),
            str(state_index),
            json.dumps(
                {
                    "status": status,
                    "total_records": total,
                    "records_written": records_written,
                }
            ),
        )
        for reason, states in states_by_reason.items()
        for state_index, (status, total, records_written) in enumerate(states)
    ]
    summaries_df = extract.write_run_summaries(
        checkpoints.get_latest_checkpoints(
            make_df(spark, "checkpoint_saves", checkpoint_rows)
        ),
        zone,
    )
    assert collect_as_dict(summaries_df, "run_id", "reason") == {
        str(reason): reason for reason in states_by_reason
    }
    assert to_multiset(
        summaries_df.filter("run_status = 'COMPLETED'"), "reason"
    ) == to_multiset([("Growth",), (None,)])
    saved_summary = json.loads(
        (
            to_local_path(zone.folder.uri) / "runs/run_id=StateFailure/run_summary.json"
        ).read_text()
    )
    assert saved_summary["failures"] == [{"state": "1"}]
    assert saved_summary["completed_at"].endswith("+00:00")


def test_strict_mode_rejects_malformed_lines_and_skips_blank_lines(spark):
    lines = [
        manifest_line(1, 0, 2),
        (2, RUN_ID, " \t"),
        (3, RUN_ID, '{"batch_id": "torn'),
    ]
    assert (
        manifests.entries(
            make_df(spark, "manifest_lines", lines[:2]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(IntegrityError, match="line 3"):
        manifests.entries(make_df(spark, "manifest_lines", lines), strict=True)


@pytest.mark.parametrize(
    ("store", "label"), [("s3://bucket", "S3"), ("gs://bucket", "GCS")]
)
def test_artifact_verification_reports_each_failure_reason(spark, store, label):
    valid_file = make_stored_file(f"{store}/good.csv", TWO)
    cases = {
        "OK": {},
        "MissingBatchFile": {"batch_file": ""},
        "MissingChecksum": {"checksum": None},
        f"Invalid{label}Uri": {"batch_file": "ftp://bucket/good.csv"},
        f"Unexpected{label}Bucket": {"batch_file": f"{store}2/good.csv"},
        f"Missing{label}Object": {"batch_file": store},
        f"{label}ObjectNotFound": {"batch_file": f"{store}/gone.csv"},
        f"{label}ObjectEmpty": {"batch_file": f"{store}/empty.csv"},
        "ChecksumMismatch": {"checksum": sha256(valid_file["file_text"][1:])},
    }
    lines = [
        manifest_line(1, 0, 2, valid_file, batch_id=name, **overrides)
        for name, overrides in cases.items()
    ]
    files_df = make_df(
        spark, "stored_files", [valid_file, (f"{store}/empty.csv", None, "")]
    )
    entries_df = manifests.entries(make_df(spark, "manifest_lines", lines))
    verified_df = manifests.verify_artifacts(entries_df, files_df, store)
    assert collect_as_dict(verified_df, "batch_id", "verdict") == {
        name: name for name in cases
    }
