"""Tests for histogram-based top-k selection against a full sort of the scores."""

import math
import random

import pytest

from rollbook.errors import InvalidRequest
from rollbook.llm.top_k import quantize, top_k
from tests.support import to_multiset, evaluate_column_function, make_df


def make_vectors_df(spark, rows):
    df = make_df(spark, "vec_id bigint, vector array<bigint>", rows).repartition(3)
    return df.selectExpr(
        "*", "'mine' AS score", "'mine' AS query", "'mine' AS query_no"
    )


def brute_force_top_k(queries, rows, k):
    expected = []
    for query_id, query in queries:
        candidates = [row for row in rows if row[0] != query_id]
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in ranked
        ]
    return to_multiset(expected)


@pytest.mark.parametrize(("largest", "per_block"), [(1, 100), (300, 25), (2**28, 100)])
def test_matches_full_sort_with_many_ties_or_large_scores(spark, largest, per_block):
    rng = random.Random(largest)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(4)])
        for vec_id in range(200)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(200, 300)]
    result_df = top_k(
        make_vectors_df(spark, rows[::7]), make_vectors_df(spark, rows), 5, per_block
    )
    assert to_multiset(result_df) == brute_force_top_k(rows[::7], rows, 5)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, []), (3, [-5]), (4, [0, 0, 9])]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None])]
    )
    assert to_multiset(top_k(vectors_df, vectors_df, 9)) == brute_force_top_k(
        valid_rows, valid_rows, 9
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = make_vectors_df(spark, [])
    single_vector_df = make_vectors_df(spark, [(1, [1])])
    assert top_k(empty_df, single_vector_df, 5).isEmpty()
    assert top_k(single_vector_df, empty_df, 5).isEmpty()
    assert top_k(single_vector_df, single_vector_df, 5).isEmpty()


def test_raises_when_scores_could_overflow(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(InvalidRequest):
        top_k(vectors_df, vectors_df, 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.999, -0.001], [], None, [1, None], [math.nan], [-math.inf]]
    quantized = evaluate_column_function(
        spark, lambda column: quantize(column, 256), vectors, "array<float>"
    )
    assert quantized == [[255, -1], [], None, None, None, None]
