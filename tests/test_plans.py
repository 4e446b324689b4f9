"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from rollbook.ingest import compaction, ledger, manifests, pages
from rollbook.models import silver
from rollbook.operators.components import edges_by_shared_token
from rollbook.operators.crowds import SkewedKeys
from rollbook.operators.ordering import OrderedGroups
from rollbook.queries import serving
from rollbook.serving import saved_searches
from rollbook.session import MAX_GROUP_ROWS_CONF, temporary_settings
from rollbook.sources.scratch import write_scratch_table
from rollbook.sources.tables import filter_by_run, read_table
from tests.support import get_physical_plan


def test_top_states_prunes_address_and_activity_columns(spark, tables):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(serving.top_states(spark, tables))
    )
    assert "state_name" in read_schema
    assert (
        "communication_address" not in read_schema and "activities" not in read_schema
    )


def test_enterprise_lookup_filters_and_deduplicates_before_single_shuffle(
    spark, tables
):
    _, before_shuffle = get_physical_plan(
        serving.enterprise_details(spark, tables, "f00d")
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "f00d" in before_shuffle
    assert "from_json" not in before_shuffle


@pytest.mark.parametrize("query", [serving.summary_tiles, serving.state_top_industries])
def test_totals_use_materialized_industry_counts(spark, tables, query):
    assert "raw_records" not in get_physical_plan(query(spark, tables))


def test_flattening_activities_needs_no_shuffle(published):
    assert "Exchange" not in get_physical_plan(
        silver.activities(published.read("silver_enterprises"))
    )


def test_saved_searches_match_enterprises_with_equi_join(spark, tables):
    plan = get_physical_plan(serving.search_request_totals(spark, tables))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_saved_searches_do_not_checkpoint_addresses_before_pagination(
    spark, tables, monkeypatch
):
    checkpointed = []
    monkeypatch.setattr(
        saved_searches, "checkpoint", lambda df: checkpointed.append(df) or df
    )
    serving.search_request_pages(spark, tables)
    (matches_df,) = checkpointed
    assert matches_df.columns == ["request_id", "enterprise_name", "enterprise_key"]


def test_pre_load_checks_push_down_run_filters(spark, tables):
    entries_df, manifest_df, ledger_df, raw_df = (
        read_table(spark, tables, name)
        for name in (
            "compaction_entries",
            "manifest_lines",
            "load_ledger",
            "raw_records",
        )
    )
    run_id = entries_df.first().run_id
    entries_df = write_scratch_table(
        compaction.validate_entries(filter_by_run(entries_df, run_id))
    )
    claims_df = ledger.plan_compacted_claims(entries_df, ledger_df, raw_df)
    pending_df = ledger.find_unclaimed_batches(
        manifests.batches(filter_by_run(manifest_df, run_id)), ledger_df, raw_df
    )
    for df, bound in [(claims_df, f"run_id,{run_id}"), (pending_df, "batch_id,")]:
        (scan,) = re.findall("FileScan.*raw_records.*", get_physical_plan(df))
        assert (
            f"GreaterThanOrEqual({bound}" in scan and f"LessThanOrEqual({bound}" in scan
        )


def test_bodies_are_shuffled_only_for_pages_with_multiple_responses(spark, tables):
    plan = get_physical_plan(
        pages.get_accepted_responses(read_table(spark, tables, "api_responses"))
    )
    single_response_plan, multi_response_plan = plan.split("Exchange hashpartitioning")
    assert "LeftAnti" in single_response_plan and "LeftSemi" in multi_response_plan


def test_row_numbering_spreads_large_duplicate_group_across_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "1 AS v"
    )
    no_coalesce_conf = {
        MAX_GROUP_ROWS_CONF: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": "8",
    }
    with temporary_settings(spark, no_coalesce_conf):
        numbered_df = OrderedGroups(df, ["key"]).number(df, ["v"], "no")
        hot_key_df = numbered_df.select(
            "*", F.spark_partition_id().alias("task")
        ).filter("key = 0")
        rows = hot_key_df.select("no", "task").collect()
    assert sorted(row.no for row in rows) == list(range(1, 20_001))
    assert len({row.task for row in rows}) >= 4


def test_aqe_splits_skewed_token_join(spark):
    tokens_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "'scope' AS scope",
        "if(id % 3 > 0, 'common', string(id div 6)) AS token",
        "md5(string(id)) AS node",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with temporary_settings(spark, skew_join_conf):
        edges_df = edges_by_shared_token(tokens_df)
        assert len(edges_df.collect()) == 39_999 + 10_000
        assert "skew=true" in get_physical_plan(edges_df)


def test_skew_join_spreads_duplicate_rows_across_partitions_without_aqe(spark):
    df = spark.range(0, 60_000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    key_counts_df = write_scratch_table(df.groupBy("key").count())
    no_aqe_conf = {
        "spark.sql.shuffle.partitions": "60",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, {MAX_GROUP_ROWS_CONF: "1000"}):
        skewed_keys = SkewedKeys(key_counts_df, ["key"], "count")
    assert "hashpartitioning" not in get_physical_plan(
        skewed_keys.join(df, key_counts_df)
    )
    with temporary_settings(spark, no_aqe_conf):
        joined_df = skewed_keys.join(df, key_counts_df).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = [
            n for _, n in joined_df.filter("key = 0").groupBy("task").count().collect()
        ]
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) <= 20_000 / 5
