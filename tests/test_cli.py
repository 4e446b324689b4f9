"""End-to-end CLI tests, from landed API pages to query results. File corruption is simulated."""

import json

import pytest

from rollbook.cli import main
from rollbook.plans.refresh import Refresh
from rollbook.sources.catalog import Catalog
from tests.support import (
    RUN_ID,
    activities,
    make_df,
    make_raw_row,
    record,
    make_response,
    write_tables,
)


@pytest.fixture
def rollbook(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_each_stage_runs_as_separate_command(rollbook, tmp_path):
    page = make_response(
        1, 0, [record("ALPHA DAIRY", activities=activities("10500")), record("BETA")], 2
    )
    tables_dir = write_tables(
        tmp_path / "tables", api_responses=[page], known_states=[("NORTH",)]
    )
    table_args = ("--tables", tables_dir)
    run_args = ("--landing", tmp_path / "landing", "--run-id", RUN_ID)
    catalog_args = ("--catalog", tmp_path / "catalog")

    assert rollbook("extract", *table_args, *run_args)[0]["run_status"] == "COMPLETED"
    assert rollbook("resume", *run_args)[0]["outcome"] == "SKIP"
    assert rollbook("compact", *run_args)[0]["compacted_batches"] == 1
    assert rollbook("load", *catalog_args, *run_args)[0]["loaded_rows"] == 2
    assert len(rollbook("refresh", *catalog_args, "--full-refresh")) == 8
    assert {row["status"] for row in rollbook("test", *catalog_args)} == {"pass"}
    assert rollbook("update", *table_args, *catalog_args, *run_args) == [
        {"inserted": 0, "updated": 0, "kept": 2, "failed_tests": 0, "failed_states": 0}
    ]
    assert rollbook("retry", *catalog_args, *run_args)[0]["outcome"] == "ALREADY_LOADED"
    assert rollbook("repair", *catalog_args, *run_args) == []
    assert len(rollbook("match", *catalog_args)) == 2

    (search_result,) = rollbook(
        "search", *catalog_args, "--name", "dairy", "--nic-code", "10500"
    )
    (details,) = rollbook("enterprise", search_result["enterprise_key"], *catalog_args)
    assert details["activities"] == [
        {"nic_code": "10500", "nic_description": "trade 10500"}
    ]
    exported = rollbook("export", tmp_path / "a.csv", *catalog_args, "--state", "NORTH")
    assert exported == [{"exported_rows": 2}]
    assert rollbook("report", "summary", *catalog_args)[0]["total_enterprises"] == 2
    assert (
        len(rollbook("trend", "forecast", *catalog_args, "--as-of", "2025-06-01")) == 4
    )
    assert rollbook("stream", "pages", *table_args, *catalog_args) == []


def test_exit_status_distinguishes_failed_tests_from_invalid_requests(
    spark, rollbook, published, tmp_path
):
    catalog_args = ("--catalog", published.folder.uri)
    assert (
        rollbook("test", *catalog_args, "--output", tmp_path / "report", status=1) == []
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 51
    assert rollbook("search", *catalog_args, status=2) == []


def test_update_fails_on_corrupt_file_and_finishes_after_its_removal(
    spark, rollbook, tmp_path
):
    pages = [
        make_response(offset, offset, [record(f"A{offset}"), record(f"B{offset}")], 6)
        for offset in (0, 2)
    ]
    existing_rows = [make_raw_row("EARLIER", run_id="an earlier run")]
    tables = {
        "api_responses": pages,
        "known_states": [("NORTH",)],
        "raw_records": existing_rows,
    }
    tables_dir = write_tables(tmp_path, **tables)
    run_args = (
        "--tables",
        tables_dir,
        "--landing",
        tmp_path / "landing",
        "--run-id",
        RUN_ID,
    )
    update_args = ("update", *run_args, "--catalog", tmp_path / "catalog")
    rollbook("extract", *run_args, status=1)
    (corrupt_file,) = tmp_path.rglob("batch_2.csv")
    corrupt_file.write_bytes(corrupt_file.read_bytes() + b"x")

    assert rollbook(*update_args, status=1) == []
    assert (
        Catalog(spark, str(tmp_path / "catalog")).properties["active_run"]["run_id"]
        == RUN_ID
    )

    corrupt_file.unlink()
    (summary,) = rollbook(*update_args, status=1)
    assert (summary["inserted"], summary["failed_states"]) == (5, 1)
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    assert (catalog.read("raw_records").count(), catalog.properties["active_run"]) == (
        5,
        None,
    )


def test_large_result_is_not_truncated(spark, rollbook, catalog):
    activities_json = activities(*map(str, range(2_500)))
    Refresh(catalog).run(
        make_df(spark, "raw_records", [make_raw_row("A", activities=activities_json)])
    )
    assert len(rollbook("report", "lists", "--catalog", catalog.folder.uri)) == 2_502
