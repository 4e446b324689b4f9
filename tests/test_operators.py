"""Test generic operators against brute-force results, with and without group splitting."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from rollbook.operators import merge, trends
from rollbook.operators.chains import follow_chains
from rollbook.operators.components import connected_components, edges_by_shared_token
from rollbook.operators.crowds import SkewedKeys
from rollbook.operators.fan_out import join_documents
from rollbook.operators.leading import top_n_rows
from rollbook.operators.near_texts import one_edit_pairs
from rollbook.operators.ordering import OrderedGroups
from rollbook.operators.packing import pack_in_order
from tests.support import to_multiset, make_df, collect_as_dict


def make_skewed_keys(rng, count):
    return rng.choices(
        ["hot", "warm", None, *"abcdefgh"], [30, 10, 10, *[1] * 8], k=count
    )


def test_row_numbers_are_consecutive_with_duplicates(spark, any_group_size):
    rng = random.Random(1)
    rows = [
        (key, rng.choice([1, 2, 2, 2, 2, 3, None]))
        for key in make_skewed_keys(rng, 120)
    ]
    df = make_df(spark, "key string, value int", rows)
    numbered_df = OrderedGroups(df, ["key"]).number(
        df, [F.desc_nulls_last("value")], "no"
    )

    key_counts, expected = defaultdict(int), []
    for key, value in sorted(rows, key=lambda row: -(row[1] or 0)):
        key_counts[key] += 1
        expected.append((key, value, key_counts[key]))
    assert to_multiset(numbered_df) == to_multiset(expected)


def test_empty_key_list_treats_all_rows_as_one_group(spark, any_group_size):
    df = spark.range(50)
    numbered_df = OrderedGroups(df, []).number(df, [F.desc("id")], "no")
    assert collect_as_dict(numbered_df, "id", "no") == {
        value: 50 - value for value in range(50)
    }


@pytest.mark.parametrize("count", [7, 1_500, 19_000, 30_000])
def test_top_n_rows_is_exact_for_any_limit(spark, count):
    df = spark.range(20_000).selectExpr("string(id % 3) AS name", "id")
    expected = sorted((str(number % 3), number) for number in range(20_000))[:count]
    actual_df = top_n_rows(df, ["name", "id"], count, total=20_000)
    assert to_multiset(actual_df) == to_multiset(
        (*row, row_no) for row_no, row in enumerate(expected, 1)
    )


def test_running_sums_and_last_values_carry_across_slices(spark, any_group_size):
    rng = random.Random(2)
    keys = make_skewed_keys(rng, 120)
    rows = [
        (key, pos, pos if rng.random() < 0.15 else None) for pos, key in enumerate(keys)
    ]
    df = make_df(spark, "key string, at int, value bigint", rng.sample(rows, len(rows)))
    groups = OrderedGroups(df, ["key"])
    summed_df = groups.sum_before(df, ["at"], F.col("value"), "total")
    actual_df = groups.last_before(summed_df, ["at"], F.col("value"), "last")

    preceding, expected = defaultdict(list), []
    for key, pos, value in rows:
        expected.append(
            (key, pos, value, sum(preceding[key]), max(preceding[key], default=None))
        )
        preceding[key] += [] if value is None else [value]
    assert to_multiset(actual_df) == to_multiset(expected)


def test_follow_chains_traverses_each_chain_to_the_end(spark, any_group_size):
    rng = random.Random(3)
    links, expected = [], []
    for key, size in {"long": 80, "ends early": 30, "short": 3, "single": 1}.items():
        positions = sorted(rng.sample(range(-20, 200), size))
        targets = {pos: pos + rng.randint(1, 9) for pos in positions}
        if key == "ends early":
            targets.update(dict.fromkeys(positions[10:20]))
        links += [(key, *link) for link in targets.items()]
        pos = positions[0]
        while pos is not None:
            expected.append((key, pos))
            candidates = [
                p for p in positions if targets[pos] is not None and p >= targets[pos]
            ]
            pos = min(candidates, default=None)
    df = make_df(spark, "key string, position bigint, target bigint", links)
    assert to_multiset(follow_chains(df, OrderedGroups(df, ["key"]))) == to_multiset(
        expected
    )


def test_follow_chains_handles_long_chain_in_one_task(spark):
    links_df = spark.range(30_000).selectExpr(
        "'k' AS key", "id AS position", "id + 3 AS target"
    )
    actual_df = follow_chains(links_df, OrderedGroups(links_df, ["key"]))
    assert to_multiset(actual_df, "position") == to_multiset(zip(range(0, 30_000, 3)))


def test_pack_in_order_fills_chunks_greedily(spark, any_group_size):
    rng = random.Random(4)
    groups = {
        ("mixed", 10): [rng.randint(1, 10) for _ in range(60)],
        ("two chunks", 3): [2, 2],
        ("exactly full", 3): [2, 1],
        ("one chunk", 1000): [7] * 9,
    }
    items, expected = [], []
    for (key, capacity), sizes in groups.items():
        chunks = [[]]
        for pos, size in enumerate(sizes):
            if sum(item[3] for item in chunks[-1]) + size > capacity:
                chunks.append([])
            chunks[-1].append((key, capacity, pos * 5, size))
        for chunk_no, chunk in enumerate(chunks):
            items += chunk
            expected += [
                (*item, chunk_no, sum(item[3] for item in chunk)) for item in chunk
            ]
    df = make_df(spark, "key string, capacity bigint, at bigint, size bigint", items)
    assert to_multiset(
        pack_in_order(df, ["key"], "at", "size", "capacity")
    ) == to_multiset(expected)


def test_connected_components_handles_long_paths_stars_and_cycles(
    spark, any_group_size
):
    rng = random.Random(5)
    nodes = [f"n{number}" for number in rng.sample(range(1000), 90)]
    path = nodes[:50]
    star = nodes[50:80]
    cycle = nodes[80:88]
    pair = nodes[88:]
    edges = [
        *(("crowded", *edge) for edge in pairwise(path)),
        *(("crowded", leaf, star[0]) for leaf in star[1:] * 2),
        *(("other", *edge) for edge in pairwise([*cycle, cycle[0]])),
        ("small", *pair),
    ]
    members = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "scope string, a string, b string", edges)
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [path, star, cycle, pair])
    )


def test_shared_token_produces_star_graph(spark):
    tokens = [("s", "common", f"n{number:02d}") for number in range(40)]
    tokens += [("s", "lonely", "n00"), ("elsewhere", "common", "x")]
    edges_df = edges_by_shared_token(
        make_df(spark, "scope string, token string, node string", tokens)
    )
    assert to_multiset(edges_df, "a", "b") == to_multiset(
        (f"n{number:02d}", "n00") for number in range(1, 40)
    )


def test_join_documents_spreads_hot_key_across_partitions(spark):
    documents_df = make_df(
        spark, "key string, text string", [("hot", "H"), ("cold", "C"), ("idle", "I")]
    )
    keys = ["hot"] * 500 + ["cold", "cold", "missing"]
    references_df = make_df(spark, "no int, key string", enumerate(keys))
    joined_df = join_documents(documents_df, references_df.hint("broadcast"), "key")
    rows = joined_df.select(
        "no", "text", F.spark_partition_id().alias("task")
    ).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        enumerate("H" * 500 + "CC")
    )
    assert len({row.task for row in rows if row.text == "H"}) > 1


def is_one_edit_apart(a, b):
    shorter, longer = sorted([a, b], key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_returns_each_pair_exactly_once(spark):
    rng = random.Random(6)
    rows = {
        (rng.choice("pq"), "".join(rng.choices("AB1", k=rng.randint(1, 5))))
        for _ in range(300)
    }
    rows |= {
        ("p", "A" * 700 + middle + "B" * 700) for middle in ("", "C", "D", "CD", "DC")
    }
    expected = [
        (a, b)
        for a, b in combinations(sorted(rows), 2)
        if a[0] == b[0] and is_one_edit_apart(a[1], b[1])
    ]
    df = make_df(spark, "block string, text string", sorted(rows))
    assert to_multiset(one_edit_pairs(df, ["block"], "text")) == to_multiset(expected)


def test_percent_change_rounds_half_to_even(spark):
    pairs = [
        (current, previous)
        for previous in (3, 16, 80, 2000)
        for current in range(0, 2100, 7)
    ]
    df = make_df(spark, "now bigint, before bigint", [*pairs, (5, 0), (5, None)])
    actual_df = df.select("*", trends.percent_change(F.col("now"), F.col("before")))
    expected = [(a, b, float(round(Fraction(100 * (a - b), b), 1))) for a, b in pairs]
    assert to_multiset(actual_df) == to_multiset(
        [*expected, (5, 0, None), (5, None, None)]
    )


def test_linear_trends_ignore_missing_periods_and_are_exact(spark):
    series = {"one": {4: 7}, "two": {1: 9, 30: 4}, "half": {1: 1, 2: 1, 3: 2, 9: 2}}
    rows = [(key, *point) for key, points in series.items() for point in points.items()]
    trends_df = trends.fit_linear_trends(
        make_df(spark, "key string, at int, n bigint", rows), ["key"], "at", "n"
    )
    forecast_df = trends_df.withColumn("step", F.lit(1)).withColumn(
        "value", trends.predict_trend("step")
    )
    assert collect_as_dict(forecast_df, "key", "value") == {
        "one": 7.0,
        "two": -1.0,
        "half": 2.5,
    }


def test_merge_replaces_whole_rows_and_uses_new_schema(spark):
    target_df = make_df(
        spark, "id int, v string, since int, old int", [(1, "a", 1, 0), (2, "b", 1, 0)]
    )
    updates_df = make_df(
        spark, "id int, v string, since int, new int", [(2, None, 2, 5), (3, "c", 2, 6)]
    )
    merged_df = merge.merge_rows(target_df, updates_df, ["id"], keep=["since"])
    assert to_multiset(
        merge.with_merge_action(merged_df, target_df, updates_df, ["id"])
    ) == to_multiset(
        [
            (1, "a", 1, None, "KEPT"),
            (2, None, 1, 5, "UPDATED"),
            (3, "c", 2, 6, "INSERTED"),
        ]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_regular_join(spark, any_group_size, how):
    keys = make_skewed_keys(random.Random(0), 300)
    left_df = make_df(
        spark, "key string, _salt int", [(key, i % 9) for i, key in enumerate(keys)]
    )
    left_df = left_df.repartition(5)
    key_counts_df = left_df.groupBy("key").agg(F.count("*").alias("n_copies"))
    right_df = key_counts_df.filter(
        "key IS DISTINCT FROM 'warm' AND key IS DISTINCT FROM 'a'"
    )
    actual_df = SkewedKeys(key_counts_df, ["key"], "n_copies").join(
        left_df, right_df, how
    )
    expected_df = left_df.join(right_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes and to_multiset(
        actual_df
    ) == to_multiset(expected_df)
