"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from rollbook.llm import near_duplicates
from rollbook.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from rollbook.llm.sketches import Similarity, estimate_similarity
from rollbook.llm.texts import TextBuffer
from tests.llm.corpus import (
    ascii_lower,
    make_corpus,
    make_document,
    perturb_text,
    make_edge_case_corpus,
    make_edge_case_rows,
    make_prose,
    make_documents_df,
    preserves_extra_columns,
    split_words,
)
from tests.support import to_multiset


def make_shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1))
    return {tuple(words[start : start + shingle_size]) for start in starts if words}


def brute_force_clusters(texts, shingle_size, threshold_pct):
    shingles, cluster_ids = [make_shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return to_multiset(
        [
            (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
            for doc_id, cluster_id in enumerate(cluster_ids)
        ]
    )


def make_near_duplicate_texts():
    """Build near-threshold variants, a long overlap chain, two close clusters, duplicates and short texts."""
    texts = [perturb_text(make_prose(0, 200), seed, seed % 9) for seed in range(150)]
    chain_words = make_prose(1, 700).split()
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 580, 8)]
    for base_text in (make_prose(2, 400), perturb_text(make_prose(2, 400), 0, 8)):
        texts += [f"{base_text} end{i}" for i in range(40)]
    texts += [make_prose(3, 50)] * 30 + [
        make_prose(3, 50).upper(),
        *(make_prose(seed, 30) for seed in range(4, 40)),
    ]
    texts += [None, None, "", " ", "a", "A", "a b", "a\tb", "b a"]
    texts += ["a a a a a", "a a a a a a", "É", "é"]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("length", "percent", "block_nodes"), [(3, 85, 512), (5, 80, 6)]
)
def test_clusters_match_brute_force(spark, length, percent, block_nodes):
    texts = make_near_duplicate_texts()
    clusters_df = group_near_duplicates(
        make_corpus(spark, texts), length, percent, block_nodes
    )
    assert to_multiset(clusters_df.drop("variant")) == brute_force_clusters(
        texts, length, percent
    )


def test_skips_cross_block_comparison_for_many_near_duplicates_or_shared_boilerplate(
    spark, any_group_size, monkeypatch
):
    across_blocks_flags = []
    original_propose = near_duplicates._LinkSearch._propose

    def propose_spy(*args, across_blocks):
        across_blocks_flags.append(across_blocks)
        return original_propose(*args, across_blocks)

    monkeypatch.setattr(near_duplicates._LinkSearch, "_propose", propose_spy)
    texts = [f"{make_prose(0, 200)} copy{i}" for i in range(200)]
    texts += [f"{make_prose(1, 150)} {make_prose(i, 50)}" for i in range(200, 400)]
    clusters_df = group_near_duplicates(make_corpus(spark, texts), block_nodes=8)
    assert to_multiset(clusters_df, "component_id") == to_multiset(
        zip([0] * 200 + list(range(200, 400)))
    )
    assert across_blocks_flags == [False]


def test_clusters_match_brute_force_with_skewed_sets_buckets_and_components(
    spark, any_group_size
):
    texts = [f"{make_prose(0, 200)} copy{i % 5}" for i in range(40)] + [
        make_prose(1, 50),
        None,
    ] * 6
    clusters_df = group_near_duplicates(make_corpus(spark, texts))
    assert to_multiset(clusters_df.drop("variant")) == brute_force_clusters(
        texts, 5, 80
    )


def test_similarity_threshold_is_exact(spark):
    words = [f"w{i}" for i in range(2_001)]
    texts = [" ".join(words[:1_700]), " ".join(words[:2_000]), " ".join(words[300:])]
    clusters_df = group_near_duplicates(
        make_corpus(spark, texts), shingle_words=1, percent=85
    )
    assert to_multiset(clusters_df, "doc_id", "component_id") == to_multiset(
        [(0, 0), (1, 0), (2, 2)]
    )


def test_odd_sketches_approximate_high_jaccard_similarities():
    texts = [perturb_text(make_prose(0, 1_000), seed, seed) for seed in range(30)]
    sketches = (
        Similarity()
        .sketch(TextBuffer([text.encode() for text in texts]))
        .field("odd_sketch")
    )
    bitmaps = np.array(sketches.to_pylist()).view(np.uint64)
    estimates = estimate_similarity(np.bitwise_count(bitmaps ^ bitmaps[0]).sum(axis=1))
    shingles = [make_shingles(text, 5) for text in texts]
    assert estimates == pytest.approx(
        [len(s & shingles[0]) / len(s | shingles[0]) for s in shingles], abs=0.07
    )


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    text = make_prose(0, 200)
    rows = [
        make_document(doc_id, perturb_text(text, seed, 1))
        for seed, doc_id in enumerate([None, 5, 5, 8])
    ]
    deduplicated_rows = drop_near_duplicates(
        make_documents_df(spark, rows * 2)
    ).collect()
    assert len(deduplicated_rows) == 1
    assert tuple(deduplicated_rows[0]) in rows[1:3]


def test_keeps_each_distinct_edge_case_row_once(spark):
    deduplicated_df = drop_near_duplicates(make_edge_case_corpus(spark))
    assert to_multiset(
        deduplicated_df, "doc_id", "text", "lang", "source", "n_chars"
    ) == to_multiset(set(make_edge_case_rows()))
    assert preserves_extra_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()
