"""Test the shuffle, sort and write costs of a refresh. All records are synthetic."""

from datetime import timedelta

import pytest

from rollbook.models import silver
from rollbook.operators.leading import keep_first
from rollbook.operators.places import build_row_bitmaps, filter_by_bitmaps
from rollbook.plans.refresh import ACTIVITIES, ENTERPRISES, Refresh, model_sizes
from rollbook.quality.data_tests import ColumnConstraint, run_tests
from rollbook.queries import warehouse
from tests.support import (
    NOON,
    activities,
    to_multiset,
    make_df,
    get_physical_plan,
    make_raw_row,
    write_tables,
)


def make_later_row(hours, name, **overrides):
    ingested_at = NOON + timedelta(hours=hours)
    return make_raw_row(
        name, run_id=f"run {hours}", ingested_at=ingested_at, **overrides
    )


def get_executed_plan(df):
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def staged(catalog, monkeypatch):
    """Record the table name and DataFrame passed to each `catalog.stage` call."""
    calls, original_stage = [], catalog.stage
    monkeypatch.setattr(
        catalog, "stage", lambda *args: calls.append(args) or original_stage(*args)
    )
    return calls


def get_write_plans(staged, model):
    plans = [get_executed_plan(df) for name, df in staged if name == model]
    assert plans
    return "".join(plans)


@pytest.mark.parametrize("most_broadcast", [0, 1_000])
def test_bitmap_filter_selects_rows_from_base_and_patch_files(
    spark, catalog, monkeypatch, most_broadcast
):
    monkeypatch.setattr(
        "rollbook.operators.places._MOST_BROADCAST_MARKS", most_broadcast
    )
    df = spark.range(0, 6_000, numPartitions=3).selectExpr(
        "id", "md5(string(id)) AS text"
    )
    catalog.replace("t", df)
    catalog.upsert(
        "t", make_df(spark, "id bigint, text string", [(8, "patched")]), ["id"]
    )
    with_positions_df = catalog.read("t", placed=True)
    selected_df = with_positions_df.filter("id % 7 > 0 AND id < 5000").selectExpr(
        "*", "nullif(id % 3, 0) AS label"
    )
    actual_df = filter_by_bitmaps(
        with_positions_df, build_row_bitmaps(selected_df, "label")
    )
    assert to_multiset(actual_df) == to_multiset(selected_df)
    assert ("ShuffledHashJoin" in get_physical_plan(actual_df)) == (most_broadcast == 0)


def test_merging_enterprises_across_batches_avoids_full_outer_join(
    spark, catalog, staged
):
    rows = [make_later_row(0, "KEPT"), make_later_row(0, "MOVED")]
    Refresh(catalog).run(make_df(spark, "raw_records", rows), through=ENTERPRISES)
    rows += [
        make_later_row(1, "MOVED", pincode=None),
        make_later_row(1, "NEW"),
        make_later_row(-1, "KEPT", pincode="1"),
    ]
    Refresh(catalog, exact=True).run(
        make_df(spark, "raw_records", rows), through=ENTERPRISES
    )
    assert "FullOuter" not in get_write_plans(staged, ENTERPRISES)
    columns = "enterprise_name", "pincode", "first_refresh_no", "refresh_no"
    assert to_multiset(catalog.read(ENTERPRISES), *columns) == to_multiset(
        [("KEPT", "403001", 1, 1), ("MOVED", None, 1, 2), ("NEW", "403001", 2, 2)]
    )


def test_text_columns_break_enterprise_ties_within_a_batch(spark, catalog):
    rows = [make_raw_row("SAME"), make_raw_row("BEATEN")]
    for raw_rows in (rows, [*rows, make_raw_row("BEATEN", pincode="999999")]):
        Refresh(catalog, exact=True).run(
            make_df(spark, "raw_records", raw_rows), ENTERPRISES
        )
    columns = "enterprise_name", "pincode", "first_refresh_no", "refresh_no"
    assert to_multiset(catalog.read(ENTERPRISES), *columns) == to_multiset(
        [("SAME", "403001", 1, 1), ("BEATEN", "999999", 1, 2)]
    )


def merge_changed_codes(spark, catalog, exact):
    rows = [
        make_later_row(0, "A", activities=activities("1", "2")),
        make_later_row(0, "B", activities=activities("3")),
    ]
    for raw_rows in (
        rows,
        [*rows, make_later_row(1, "A", activities=activities("2", "4"))],
    ):
        Refresh(catalog, exact=exact).run(
            make_df(spark, "raw_records", raw_rows), ACTIVITIES
        )
    return to_multiset(catalog.read(ACTIVITIES), "nic_code", "refresh_no")


def test_replacing_codes_does_not_shuffle_activities(spark, catalog, staged):
    assert merge_changed_codes(spark, catalog, exact=True) == to_multiset(
        [("2", 2), ("3", 1), ("4", 2)]
    )
    assert "hashpartitioning" not in get_write_plans(staged, ACTIVITIES)


def test_dropped_codes_are_counted_without_window_over_snapshots(spark, tmp_path):
    versions = [activities("1", "2", "3"), activities("2", "4"), "[]"]
    rows = [
        make_later_row(i, "A", activities=activities_json)
        for i, activities_json in enumerate(versions)
    ]
    tables_dir = write_tables(tmp_path, raw_records=[*rows, make_later_row(2, "B")])
    snapshots_df = warehouse.refresh_with_lookback(
        spark, tables_dir, ["run 1", "run 2"]
    )
    assert "Window" not in get_physical_plan(snapshots_df)
    assert to_multiset(
        snapshots_df, "delivery", "enterprise_name", "dropped_codes"
    ) == to_multiset([(1, "A", 0), (2, "A", 2), (3, "A", 2), (3, "B", 0)])


def test_drift_check_rebuild_does_not_shuffle_superseded_records(
    spark, tmp_path, monkeypatch
):
    def keep_first_spy(df, *args):
        shuffled_counts.append(df.count())
        return keep_first(df, *args)

    shuffled_counts = []
    monkeypatch.setattr(silver, "keep_first", keep_first_spy)
    rows = [make_later_row(i, "A", activities=activities(str(i))) for i in range(6)]
    rows.append(make_later_row(5, "A", activities=activities("9", "0")))
    rows.append(
        {**make_later_row(6, "LATE", activities=activities("7")), "ingested_at": NOON}
    )
    tables_dir = write_tables(tmp_path, raw_records=rows)
    drift_df = warehouse.incremental_drift(spark, tables_dir, ["run 1", "run 2"])
    assert to_multiset(drift_df.drop("enterprise_key")) == to_multiset(
        [("CURRENT", 1, 0), ("MISSING", 0, 1)]
    )
    assert shuffled_counts == [3]


def test_full_refresh_does_not_sort_or_shuffle_whole_bronze_rows(
    spark, catalog, staged
):
    rows = [
        make_later_row(i, name, pincode=str(i))
        for i in range(3)
        for name in ("A", "B", "42")
    ]
    Refresh(catalog, full=True).run(
        make_df(spark, "raw_records", rows * 2), through=ENTERPRISES
    )
    plan = get_write_plans(staged, ENTERPRISES)
    assert "Sort" not in plan and "hashpartitioning" not in plan
    actual = to_multiset(catalog.read(ENTERPRISES), "enterprise_name", "pincode")
    assert actual == to_multiset([("A", "000002"), ("B", "000002")])


def test_md5_keys_compress_to_near_binary_size(spark, catalog):
    catalog.replace("t", spark.range(20_000).selectExpr("md5(string(id)) AS key"))
    assert catalog.folder.size("t") < 20_000 * 22


def test_upserting_codes_does_not_shuffle_activities(spark, catalog, staged):
    merged = merge_changed_codes(spark, catalog, exact=False)
    assert merged == to_multiset([("1", 1), ("2", 2), ("3", 1), ("4", 2)])
    assert "hashpartitioning" not in get_write_plans(staged, ACTIVITIES)


def test_key_counts_skip_partial_aggregation_before_shuffle(spark):
    keys_df = spark.range(5).selectExpr("nullif(id div 2, 0) AS enterprise_key")
    sizes_df = model_sizes({ENTERPRISES: keys_df}, count_keys=True)
    assert (
        "Aggregate"
        not in get_physical_plan(sizes_df).rpartition("Exchange hashpartitioning")[2]
    )
    assert to_multiset(sizes_df) == to_multiset([(ENTERPRISES, 5, 3)])


def test_null_counts_are_aggregated_before_unpivoting(spark):
    df = spark.range(6).selectExpr("id", "nullif(id % 2, 0) AS odd")
    report_df = run_tests(
        {"t": df}, {"t": [ColumnConstraint("id"), ColumnConstraint("odd")]}
    )
    assert "Aggregate" in get_physical_plan(report_df).rpartition("Generate")[2]
    assert to_multiset(report_df, "column_name", "failures") == to_multiset(
        [("id", 0), ("odd", 3)]
    )
