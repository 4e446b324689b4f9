"""Tests for full and incremental refreshes of the warehouse models."""

from datetime import timedelta

import pytest

from rollbook.models import bronze, gold, silver
from rollbook.models.star import LiveStarSchema, PublishedStarSchema
from rollbook.plans import replay
from rollbook.plans.refresh import (
    ACTIVITIES,
    BRONZE,
    ENTERPRISES,
    MODEL_KEYS,
    Refresh,
    model_sizes,
    read_published_models,
)
from rollbook.quality import data_tests, history
from rollbook.queries import warehouse
from rollbook.queries.expected import expected_sql
from rollbook.schemas import RECORD_COLUMNS
from rollbook.sources.catalog import Catalog
from rollbook.sources.tables import create_empty_table, read_table
from tests.support import (
    NOON,
    SimulatedCrash,
    activities,
    to_multiset,
    connect_duckdb,
    query_expected_rows,
    make_df,
    collect_as_dict,
    make_raw_row,
    stop,
)

AUDIT_COLUMNS = (
    *("bronze_loaded_at", "silver_loaded_at", bronze.SOURCE_SPELLING_COLUMN),
    *("refresh_no", "first_refresh_no", "bronze_refresh_no"),
)


def make_later_row(hours, name, **overrides):
    return make_raw_row(
        name,
        run_id=f"run {hours}",
        ingested_at=NOON + timedelta(hours=hours),
        **overrides,
    )


@pytest.mark.parametrize("model", MODEL_KEYS)
def test_full_refresh_publishes_each_model(published, tables, model):
    assert to_multiset(
        published.read(model).drop(*AUDIT_COLUMNS)
    ) == query_expected_rows(connect_duckdb(tables), model)


def test_bronze_and_history_results_are_independent_of_group_size(
    spark, tables, any_group_size
):
    raw_df = read_table(spark, tables, "raw_records")
    connection = connect_duckdb(tables)
    assert to_multiset(
        bronze.build_records(raw_df).drop(*AUDIT_COLUMNS)
    ) == query_expected_rows(connection, "bronze_records")
    assert to_multiset(history.address_history(raw_df)) == query_expected_rows(
        connection, "enterprise_history"
    )


def test_live_and_published_star_schemas_match_for_each_projection(
    spark, published, tables
):
    star_schemas = LiveStarSchema(
        read_table(spark, tables, "raw_records")
    ), PublishedStarSchema(published)
    queries = [
        *(
            ("enterprises", "enterprise_key", column)
            for column in gold.ENTERPRISE_COLUMNS[3:]
        ),
        ("activities", "enterprise_key"),
        ("activities", "pincode"),
        ("profiles", "enterprise_key"),
        ("geography",),
        ("industries",),
        ("industry_sizes",),
        ("industry_sizes", "state_name"),
    ]
    for method, *columns in queries:
        live_rows, published_rows = (
            to_multiset(getattr(star, method)(*columns)) for star in star_schemas
        )
        assert live_rows == published_rows, (method, columns)
    live_rows, published_rows = (
        list(map(to_multiset, star.census("state_name", "district_name")))
        for star in star_schemas
    )
    assert live_rows == published_rows


def test_incremental_refresh_upserts_without_deleting(spark, catalog):
    rows = [
        make_later_row(0, "KEPT"),
        make_later_row(0, "MOVED", activities=activities("1", "2")),
    ]
    Refresh(catalog).run(make_df(spark, "raw_records", rows))
    updated_activities = '[{"NIC5DigitId": "2", "Description": "zebra"}]'
    rows += [
        make_later_row(1, "MOVED", pincode=None, activities=updated_activities),
        make_later_row(1, "NEW"),
        make_later_row(-1, "LATE"),
    ]
    raw_df = make_df(spark, "raw_records", rows)
    Refresh(catalog, loaded_at=NOON).run(raw_df)

    stored_rows = to_multiset(
        catalog.read(ENTERPRISES),
        "enterprise_name",
        "pincode",
        "first_refresh_no",
        "refresh_no",
    )
    assert stored_rows == to_multiset(
        [("KEPT", "403001", 1, 1), ("MOVED", None, 1, 2), ("NEW", "403001", 2, 2)]
    )
    assert collect_as_dict(catalog.read(ACTIVITIES), "nic_code", "refresh_no") == {
        "1": 1,
        "2": 2,
    }
    assert (
        collect_as_dict(catalog.read("dim_nic_code"), "nic_code", "nic_description")[
            "2"
        ]
        == "zebra"
    )
    assert (
        collect_as_dict(catalog.read(BRONZE), "refresh_no", "bronze_loaded_at")[2]
        == NOON
    )

    rows_before = {
        model: to_multiset(df) for model, df in read_published_models(catalog).items()
    }
    Refresh(catalog).run(raw_df)
    assert {
        model: to_multiset(df) for model, df in read_published_models(catalog).items()
    } == rows_before

    Refresh(catalog, full=True).run(raw_df)
    row_counts = collect_as_dict(
        model_sizes(read_published_models(catalog)), "model", "row_count"
    )
    assert (row_counts[BRONZE], row_counts[ENTERPRISES], row_counts[ACTIVITIES]) == (
        5,
        4,
        1,
    )


def test_exact_refresh_matches_full_rebuild_and_is_idempotent(spark, tables, catalog):
    raw_df = read_table(spark, tables, "raw_records")
    assert not replay.find_late_batches(raw_df, warehouse.DELIVERY_BOUNDARIES).isEmpty()
    # Cover both late-arriving batches and late-arriving rows of already merged batches.
    for snapshot_df in [
        *replay.iter_delivery_snapshots(raw_df.filter("hash(*) > 0"), ["20260701"]),
        raw_df,
    ]:
        Refresh(catalog, exact=True).run(snapshot_df)
    for model, df in read_published_models(catalog).items():
        assert to_multiset(df.drop(*AUDIT_COLUMNS)) == query_expected_rows(
            connect_duckdb(tables), model
        )

    rows_before = {
        model: to_multiset(df) for model, df in read_published_models(catalog).items()
    }
    Refresh(catalog, exact=True).run(raw_df)
    assert {
        model: to_multiset(df) for model, df in read_published_models(catalog).items()
    } == rows_before


def test_raw_columns_can_be_restored_from_typed_rows(spark, tables):
    raw_df = read_table(spark, tables, "raw_records")
    typed_df = bronze.cast_rows(raw_df).selectExpr("struct(*) AS row")
    assert to_multiset(
        typed_df.select(*bronze.restore_raw_columns(typed_df.row))
    ) == to_multiset(raw_df, *RECORD_COLUMNS)


def test_refresh_without_new_rows_writes_no_bronze_or_silver_files(spark, catalog):
    def list_model_files():
        models = (BRONZE, ENTERPRISES, ACTIVITIES)
        return [set(catalog.read(model).inputFiles()) for model in models]

    raw_df = make_df(
        spark, "raw_records", [make_raw_row("A", activities=activities("1"))]
    )
    Refresh(catalog).run(raw_df, through=ACTIVITIES)
    files_before = list_model_files()
    Refresh(catalog).run(raw_df, through=ACTIVITIES)
    assert list_model_files() == files_before


def test_refresh_migrates_tables_missing_source_spelling_column(spark, catalog):
    raw_df = make_df(spark, "raw_records", [make_raw_row("A")])
    Refresh(catalog).run(raw_df, through=ENTERPRISES)
    expected_columns = catalog.read(ENTERPRISES).columns
    for model in (BRONZE, ENTERPRISES):
        catalog.replace(
            model,
            catalog.read(model).drop(
                bronze.SOURCE_SPELLING_COLUMN, "bronze_refresh_no"
            ),
        )
    Refresh(catalog).run(raw_df, through=ENTERPRISES)
    assert (catalog.read(ENTERPRISES).columns, catalog.read(ENTERPRISES).count()) == (
        expected_columns,
        1,
    )


def test_reloaded_batch_upserts_its_bronze_rows(spark, catalog):
    rows = [make_raw_row("A"), make_raw_row("B")]
    Refresh(catalog).update_bronze(make_df(spark, "raw_records", rows))
    rows += [make_raw_row("C", ingested_at=NOON + timedelta(hours=1))]
    Refresh(catalog).update_bronze(make_df(spark, "raw_records", rows))
    assert collect_as_dict(
        catalog.read(BRONZE), "enterprise_name", "source_row_number"
    ) == {"C": 1, "B": 2}


def test_refresh_recovers_from_empty_initial_load_and_crashes_between_models(
    spark, catalog, monkeypatch
):
    Refresh(catalog).run(create_empty_table(spark, "raw_records"))
    sizes_df = model_sizes(read_published_models(catalog), count_keys=True)
    assert to_multiset(sizes_df, "row_count", "key_count") == {(0, 0): 8}
    rows = []
    for hours, step in enumerate(
        ["rebuild_gold", "update_activities", "update_enterprises"]
    ):
        rows.append(make_later_row(hours, step, activities=activities(step)))
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Refresh, step, stop)
            Refresh(catalog).run(make_df(spark, "raw_records", rows))
        assert catalog.read("dim_enterprise").isEmpty()

    reopened_catalog = Catalog(spark, catalog.folder.uri)
    Refresh(reopened_catalog).run(make_df(spark, "raw_records", rows))
    activities_df = PublishedStarSchema(reopened_catalog).activities("enterprise_name")
    assert to_multiset(activities_df, "enterprise_name", "nic_code") == to_multiset(
        (row["enterprise_name"],) * 2 for row in rows
    )


def test_geography_spelling_variants_fan_out_facts_unless_deduplicated(spark):
    rows = [
        make_raw_row("A"),
        make_raw_row("B", district_name="HILLS"),
        make_raw_row("C", pincode=None),
    ]
    enterprises_df = silver.enterprises_from_raw(make_df(spark, "raw_records", rows))
    geography_df = gold.dim_geography(enterprises_df)
    assert gold.fct_registrations(enterprises_df, geography_df).count() == 5
    facts_df = gold.fct_registrations(
        enterprises_df, geography_df, one_row_per_enterprise=True
    )
    assert (facts_df.count(), facts_df.filter("geo_key IS NULL").count()) == (3, 1)
    facts_df = gold.fct_registrations(enterprises_df, geography_df, match_nulls=True)
    assert facts_df.filter("geo_key IS NULL").isEmpty()


def test_data_test_failure_counts_match_individual_sql_queries(
    spark, published, tables
):
    connection = connect_duckdb(tables)
    for model in MODEL_KEYS:
        audit_columns_sql = "now() AS bronze_loaded_at, now() AS silver_loaded_at"
        connection.sql(
            f"CREATE TABLE stored_{model} AS SELECT *, {audit_columns_sql} FROM ({expected_sql(model)})"
        )
    expected = []
    for model, constraints in data_tests.SUITE.items():
        for constraint in constraints:
            column = constraint.column
            failure_clauses = {
                "not_null": f"{column} IS NULL",
                "unique": f"{column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1",
                "relationships": f"{column} NOT IN (SELECT {column} FROM stored_{constraint.parent})",
            }
            for test in constraint.tests():
                violations = connection.sql(
                    f"SELECT 1 FROM stored_{model} WHERE {failure_clauses[test]}"
                )
                failure_count = len(violations.fetchall())
                status = (
                    {"error": "fail", "warn": "warn"}[constraint.severity]
                    if failure_count
                    else "pass"
                )
                expected.append(
                    (model, column, test, constraint.severity, failure_count, status)
                )

    assert len(expected) == 51
    assert to_multiset(
        data_tests.run_tests(read_published_models(published))
    ) == to_multiset(expected)
    assert to_multiset(warehouse.data_tests_report(spark, tables)) == to_multiset(
        expected
    )


def test_orphan_rows_fail_relationship_test_and_warnings_do_not_fail_suite(spark):
    models = {
        "child": make_df(spark, "id int", [(1,), (2,), (2,), (None,)]),
        "parent": make_df(spark, "id int", [(1,), (None,)]),
    }
    for severity in ("warn", "error"):
        constraint = data_tests.ColumnConstraint(
            "id", unique=True, parent="parent", severity=severity
        )
        report_df = data_tests.run_tests(models, {"child": [constraint]})
        failure_counts = collect_as_dict(report_df, "test", "failures")
        assert failure_counts == {"not_null": 1, "unique": 1, "relationships": 2}
        assert data_tests.has_failed(report_df) == (severity == "error")
