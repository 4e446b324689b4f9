"""Tests for source mixing: word budgets checked against iterative reallocation, and output rows."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rollbook.llm.mixing import cyclic_weights, mix_documents, plan_mix
from rollbook.session import MAX_GROUP_ROWS_CONF, temporary_settings
from tests.llm.corpus import (
    make_document,
    make_edge_case_corpus,
    make_edge_case_rows,
    make_prose,
    make_documents_df,
    preserves_extra_columns,
    split_words,
)
from tests.support import to_multiset, make_df, collect_as_dict

SOURCE_DOC_COUNTS = {"Z": 200, "a": 40, "b": 2, "c": 25, "é": 9, None: 30}
ROWS = [
    make_document(doc_id, make_prose(doc_id, 1 + doc_id % 40), source=source)
    for doc_id, source in enumerate(Counter(SOURCE_DOC_COUNTS).elements())
]


def compute_capped_targets(sizes, weights, max_epochs):
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: Fraction(remaining_budget * weights[s], uncapped_weight)
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in targets
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_each_source_contributes_its_target_word_count(spark, any_group_size):
    documents_df = make_documents_df(spark, ROWS)
    weights_df = cyclic_weights(documents_df, (1, 2, 3))
    assert collect_as_dict(weights_df, "source", "weight") == dict(
        zip(SOURCE_DOC_COUNTS, [1, 2, 3] * 2, strict=True)
    )
    sizes = Counter()
    for _, text, _, source, _ in ROWS:
        sizes[source] += len(split_words(text))
    plan_rows = plan_mix(documents_df, weights_df).collect()
    for source, target in compute_capped_targets(
        sizes, collect_as_dict(weights_df, "source", "weight"), 3
    ).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * SOURCE_DOC_COUNTS[source]
        )
        assert sum(row.taken for row in source_rows) == int(target + Fraction(1, 2))
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1
        epochs = target // sizes[source]
        assert all(
            epochs <= row.taken / row.size <= min(epochs + 1, 3) for row in source_rows
        )


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark):
    documents_df = make_documents_df(spark, ROWS)
    weights_df = cyclic_weights(documents_df, (1, 2, 3))
    word_counts = Counter()
    for row in mix_documents(
        make_documents_df(spark, ROWS[::-1]).repartition(5), weights_df
    ).collect():
        assert ROWS[row.doc_id][1].startswith(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter(
        collect_as_dict(plan_mix(documents_df, weights_df), "doc_id", "taken")
    )


def test_plan_handles_duplicates_at_budget_cutoff_and_unweighted_source(spark):
    rows = [make_document(1, make_prose(1, 10))] * 4 + [
        make_document(2, make_prose(2, 10), source="other")
    ]
    weights_df = make_df(
        spark, "source string, weight double", [("web", 1.0), ("absent", 5.0)]
    )
    plan_df = plan_mix(make_documents_df(spark, rows), weights_df, total_share=0.5)
    assert to_multiset(plan_df, "doc_id", "target", "taken") == to_multiset(
        [(1, 25.0, 6)] * 4 + [(2, 0.0, 0)]
    )


def test_skewed_source_is_split_across_partitions_without_broadcast_join(spark):
    documents_df = spark.range(0, 6_000, numPartitions=20).selectExpr(
        "id AS doc_id",
        "'two words' AS text",
        "if(id % 3 = 0, NULL, string(id % 60)) AS source",
    )
    large_input_settings = {
        MAX_GROUP_ROWS_CONF: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, large_input_settings):
        plan_df = plan_mix(documents_df, cyclic_weights(documents_df, (1, 2, 3)))
        plan_rows = plan_df.select(
            "source", "taken", F.spark_partition_id().alias("task")
        ).collect()
    rows_per_partition = Counter(row.task for row in plan_rows if row.source is None)
    assert (
        rows_per_partition.total() == 2_000
        and max(rows_per_partition.values()) < 2_000 / 3
    )
    assert sum(row.taken for row in plan_rows) == pytest.approx(12_000, abs=41 / 2)


def test_plans_and_mixes_edge_case_rows(spark, any_group_size):
    documents_df = make_edge_case_corpus(spark)
    weights_df = cyclic_weights(documents_df, (1, 2, 3))
    plan_df = plan_mix(documents_df, weights_df)
    mixed_df = mix_documents(documents_df, weights_df)
    expected_sizes = [
        (doc_id, len(split_words(text))) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert to_multiset(plan_df, "doc_id", "size") == to_multiset(expected_sizes)
    assert plan_df.filter("size = 0 AND taken <> 0").isEmpty()
    assert mixed_df.columns == documents_df.columns
    assert mixed_df.filter("doc_id = 6").count() == 6
    assert preserves_extra_columns(plan_df) and preserves_extra_columns(mixed_df)


@pytest.mark.parametrize(
    "rows", [[], [make_document(1, None)]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_rows(spark, rows):
    documents_df = make_documents_df(spark, rows)
    assert mix_documents(documents_df, cyclic_weights(documents_df, (1,))).isEmpty()
