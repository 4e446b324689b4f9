"""Test retrying interrupted runs and repairing batches. Corrupt files are synthetic."""

import json
from datetime import timedelta

import pytest

from rollbook.errors import InvalidRequest
from rollbook.ingest import ledger
from rollbook.plans import retry
from rollbook.plans.load import LEDGER_TABLE, RAW_TABLE
from rollbook.plans.refresh import ENTERPRISES, Refresh
from rollbook.plans.registry import DATA_TESTS
from rollbook.queries import ingest, jobs
from rollbook.queries.expected import expected_sql
from rollbook.queries.workspace import open_catalog, open_loaded_catalog, open_zone
from rollbook.sources.catalog import Catalog
from tests.support import (
    NOON,
    RUN_ID,
    SimulatedCrash,
    to_multiset,
    collect_as_dict,
    stop,
    write_tables,
)
from tests.written_runs import RunBuilder, build_run_tables


def make_interrupted_run(run_id, total=4):
    """Build a run with two batches in its manifest and a checkpoint covering only the first."""
    run = RunBuilder(run_id)
    run.batch(0)
    run.batch(2)
    progress = {
        "total_records": total,
        "records_written": 2,
        "last_completed_offset": 2,
    }
    body = json.dumps({"status": "IN_PROGRESS", **progress})
    run.add("checkpoint_saves", run_id=run_id, source_state="NORTH", body_text=body)
    return run


@pytest.fixture(scope="module")
def stopped_runs(tmp_path_factory):
    runs = [
        make_interrupted_run(name)
        for name in ("loaded", "damaged", "blocked", "fresh", "compacted")
    ]
    loaded, damaged, blocked, fresh, compacted = runs
    for offset in (0, 2):
        loaded.load(offset)
        loaded.book(offset)
    damaged.tables["stored_files"][0]["file_text"] += "x"
    blocked.book(0, load_status="LOADING")
    fresh.load(0)
    compacted.compact(0, 2)
    compacted.tables["stored_files"].pop(0)
    runs.append(make_interrupted_run("short", total=6))
    return write_tables(tmp_path_factory.mktemp("stopped"), **build_run_tables(*runs))


def test_retry_stops_each_run_at_first_failing_stage(spark, stopped_runs, tmp_path):
    assert to_multiset(
        jobs.registry_retry(spark, stopped_runs, str(tmp_path))
    ) == to_multiset(
        [
            ("short", "EXTRACT_FAILED", 4, 0, 0, 0),
            ("loaded", "ALREADY_LOADED", 4, 0, 4, 4),
            ("damaged", "COMPACT_FAILED", 4, 0, 0, 0),
            ("blocked", "LOAD_FAILED", 4, 0, 0, 0),
            ("fresh", "COMPLETED", 4, 2, 4, 4),
            ("compacted", "COMPLETED", 4, 4, 4, 4),
        ]
    )
    catalog = open_catalog(spark, str(tmp_path))
    zone = open_zone(spark, str(tmp_path))
    assert to_multiset(zone.compaction_entries(), "run_id") == to_multiset(
        [("blocked",), ("fresh",)]
    )
    assert catalog.properties["active_run"] is not None
    assert (catalog.read(DATA_TESTS).count(), zone.run_summaries().count()) == (51, 6)


def test_interrupted_retry_can_be_resumed(spark, stopped_runs, tmp_path, monkeypatch):
    job_args = spark, stopped_runs, str(tmp_path)
    for target, stage in [(retry, "load"), (Refresh, "rebuild_gold")]:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(target, stage, stop)
            jobs.registry_retry(*job_args, "fresh")
    for other_run_id in ("loaded", "mistyped"):
        with pytest.raises(InvalidRequest):
            jobs.registry_retry(*job_args, other_run_id)
    assert to_multiset(
        jobs.registry_retry(*job_args, "fresh"), "raw_rows", "enterprises"
    ) == to_multiset([(4, 4)])
    catalog = open_catalog(spark, str(tmp_path))
    assert (
        catalog.read("dim_enterprise").count(),
        catalog.properties["active_run"],
    ) == (8, None)


def test_repaired_batches_reconcile_and_others_are_untouched(
    spark, tmp_path, monkeypatch
):
    run = RunBuilder(RUN_ID)
    for offset in (0, 2, 4, 6, 8):
        run.batch(offset)
        run.book(offset)
    run.load(0)
    run.load(2)
    run.load(2, ingested_at=NOON + timedelta(hours=1), enterprise_name="STRAY")
    run.load(6, source_offset=7)
    run.compact(4, 6)
    for corrupt_file in run.tables["stored_files"][3:5]:
        corrupt_file["file_text"] += "x"
    job_args = (
        spark,
        write_tables(tmp_path, **build_run_tables(run)),
        str(tmp_path / "output"),
    )
    catalog = open_loaded_catalog(*job_args)
    Refresh(catalog).run(catalog.read(RAW_TABLE), through=ENTERPRISES)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Catalog, "publish", stop)
        jobs.raw_batch_repair(*job_args)
    assert to_multiset(
        jobs.raw_batch_repair(*job_args).drop("run_id", "batch_id")
    ) == to_multiset(
        [
            ("COUNT_MISMATCH", "BATCH_FILE", NOON, 4, 2, 0, 2),
            ("RAW_MISSING", "BATCH_FILE", jobs.DEFAULT_LOAD_TIME, 0, 2, 2, 0),
            ("LINEAGE_MISMATCH", "COMPACTED_FILE", NOON, 2, 2, 0, 0),
            ("RAW_MISSING", "NONE", None, 0, 0, 0, 0),
        ]
    )
    assert to_multiset(jobs.raw_batch_repair(*job_args), "repaired_from") == {
        ("NONE",): 1
    }

    catalog = open_loaded_catalog(*job_args)
    batches_df = ingest.listed_batches(*job_args[:2])
    reconciliation_df = ledger.reconcile_batches(
        batches_df, catalog.read(LEDGER_TABLE), catalog.read(RAW_TABLE)
    )
    assert to_multiset(reconciliation_df, "verdict") == {
        ("OK",): 4,
        ("RAW_MISSING",): 1,
    }
    Refresh(catalog).run(catalog.read(RAW_TABLE))
    offsets_by_name = collect_as_dict(
        catalog.read(ENTERPRISES), "enterprise_name", "source_offset"
    )
    assert sorted(offsets_by_name.values()) == [0, 0, 2, 2, 4, 4, 6, 6]
    assert not Refresh(catalog).full
