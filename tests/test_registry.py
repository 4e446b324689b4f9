"""End-to-end tests from landed API pages to the gold layer. Corrupt files are synthetic."""

import re
from collections import Counter

import pytest

from rollbook.errors import IntegrityError, InvalidRequest
from rollbook.ingest import compaction, manifests
from rollbook.plans import registry
from rollbook.plans.load import RAW_TABLE, load, load_run
from rollbook.plans.refresh import Refresh
from rollbook.plans.registry import RegistryUpdate
from rollbook.queries import jobs
from rollbook.queries.expected import expected_sql
from rollbook.sources.catalog import Catalog
from tests.support import (
    RUN_ID,
    SimulatedCrash,
    to_multiset,
    connect_duckdb,
    query_expected_rows,
    make_df,
    record,
    make_response,
    stop,
)

ACTIVITY_KEY = ("enterprise_key", "nic_code")


@pytest.fixture
def landed(spark):
    pages = [
        make_response(1, 0, [record("ONE"), record("TWO")], 5),
        make_response(2, 2, [record("TWO"), record("THREE", pincode="NULL")], 5),
        make_response(3, 0, [record("FOUR")], 1, run_id="a later run"),
    ]
    return make_df(spark, "api_responses", pages), make_df(
        spark, "known_states", [("NORTH",)]
    )


def test_full_refresh_rebuilds_from_old_and_new_rows(spark, tables):
    actual_df = jobs.registry_full_refresh(spark, tables)
    connection = connect_duckdb(tables)
    connection.sql(f"INSERT INTO raw_records {expected_sql('extracted_raw_rows')}")
    code_counts = Counter(
        key
        for key, _ in query_expected_rows(
            connection, "silver_activities", *ACTIVITY_KEY
        )
    )
    enterprises = query_expected_rows(
        connection, "silver_enterprises", *actual_df.columns[:-1]
    )
    assert to_multiset(actual_df) == to_multiset(
        (*row, code_counts[row[0]]) for row in enterprises
    )


def test_incremental_update_merges_only_new_rows(spark, tables):
    actual_df = jobs.registry_incremental_update(spark, tables)
    connection = connect_duckdb(tables)

    def query_expected_silver():
        enterprises = query_expected_rows(
            connection, "silver_enterprises", *actual_df.columns[:-2]
        )
        return {row[0]: row for row in enterprises}, query_expected_rows(
            connection, "silver_activities", *ACTIVITY_KEY
        )

    old_enterprises, old_codes = query_expected_silver()
    connection.sql(
        f"CREATE OR REPLACE TABLE raw_records AS {expected_sql('extracted_raw_rows')}"
    )
    new_enterprises, new_codes = query_expected_silver()
    code_counts = Counter(key for key, _ in old_codes | new_codes)
    actions = {
        key: "UPDATED" if key in old_enterprises else "INSERTED"
        for key in new_enterprises
    }
    assert set(actions.values()) == {"UPDATED", "INSERTED"}
    assert to_multiset(actual_df) == to_multiset(
        (*row, actions.get(key, "KEPT"), code_counts[key])
        for key, row in (old_enterprises | new_enterprises).items()
    )


def test_active_run_resumes_after_crash_at_any_stage(
    spark, landed, zone, catalog, monkeypatch
):
    def restart(run_id=None):
        return RegistryUpdate(zone, Catalog(spark, catalog.folder.uri), run_id)

    restart(RUN_ID)
    for target, stage in [
        (registry, "compact"),
        (registry, "load"),
        (Refresh, "update_activities"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(target, stage, stop)
            restart().run(*landed)
    with pytest.raises(InvalidRequest, match=RUN_ID):
        restart("a later run")

    update = restart()
    assert to_multiset(
        update.run(*landed), "enterprise_name", "pincode", "merge_action"
    ) == to_multiset(
        [
            ("ONE", "403001", "INSERTED"),
            ("TWO", "403001", "INSERTED"),
            ("THREE", None, "INSERTED"),
        ]
    )
    assert to_multiset(update.catalog.read(RAW_TABLE), "run_id") == {(RUN_ID,): 4}
    assert restart("a later run").run_id == "a later run"


def test_run_without_pages_does_not_stay_active(landed, zone, catalog):
    with pytest.raises(InvalidRequest, match="mistyped"):
        RegistryUpdate(zone, catalog, "mistyped").run(*landed)
    assert RegistryUpdate(zone, catalog, RUN_ID).run_id == RUN_ID


def test_require_complete_fails_update_on_incomplete_extraction(landed, zone, catalog):
    with pytest.raises(IntegrityError, match="StateFailure"):
        RegistryUpdate(zone, catalog, RUN_ID).run(*landed, require_complete=True)
    assert RAW_TABLE not in catalog


def test_row_count_mismatch_between_stages_fails_update(
    landed, zone, catalog, monkeypatch
):
    def load_nothing(catalog, files_df, **options):
        return load(catalog, files_df.limit(0), **options)

    monkeypatch.setattr(registry, "load", load_nothing)
    with pytest.raises(IntegrityError, match="row counts differ"):
        RegistryUpdate(zone, catalog, RUN_ID).run(*landed)
    assert catalog.properties["active_run"]["run_id"] == RUN_ID


def test_page_exceeding_max_rows_is_loaded_from_its_own_file(landed, zone, catalog):
    RegistryUpdate(zone, catalog, RUN_ID).run(*landed, max_rows=1)
    assert to_multiset(zone.compaction_entries(RUN_ID), "record_count") == {(2,): 2}
    assert (
        catalog.read(RAW_TABLE).count(),
        catalog.read(registry.DATA_TESTS).count(),
    ) == (4, 51)


def test_rerun_keeps_compaction_manifest_complete(
    spark, landed, zone, catalog, tmp_path
):
    responses_df, known_states_df = landed
    RegistryUpdate(zone, catalog, RUN_ID).run(
        responses_df.filter("page_offset = 0"), known_states_df
    )
    initial_files = to_multiset(zone.compaction_entries(RUN_ID), "batch_file")
    RegistryUpdate(zone, catalog, RUN_ID).run(responses_df, known_states_df)

    batches_df = manifests.batches(zone.manifest_lines(RUN_ID), zone.layout)
    entries_df = zone.compaction_entries(RUN_ID)
    assert to_multiset(
        compaction.check_coverage(batches_df, entries_df), "verdict"
    ) == {("MATCH",): 2}
    assert initial_files < to_multiset(entries_df, "batch_file")
    assert catalog.read(RAW_TABLE).count() == 4
    reload_report_df = load_run(zone, Catalog(spark, str(tmp_path / "other")), RUN_ID)
    assert to_multiset(reload_report_df, "loaded_rows", "run_status") == to_multiset(
        [(4, "COMPLETED")]
    )


def test_new_run_id_includes_start_timestamp():
    assert re.fullmatch(r"\d{8}T\d{6}Z_[0-9a-f]{8}", registry.new_run_id())
