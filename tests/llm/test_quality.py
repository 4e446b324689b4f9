"""Tests for text statistics, monotonic boosted trees and the weakly supervised quality classifier."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from rollbook.llm.boosted_trees import fit_forest
from rollbook.llm.quality_rules import COUNTS, apply_quality_rules, fit_quality_trees
from rollbook.llm.weak_labels import (
    estimate_accuracies,
    fit_quality_scorer,
    score_quality,
)
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_corpus,
    make_junk_text,
    make_edge_case_corpus,
    make_edge_case_rows,
    make_prose,
    preserves_extra_columns,
    split_words,
)
from tests.support import to_multiset, make_df, collect_as_dict


def make_examples(seeds):
    return [
        (make_junk_text if seed % 5 == 0 else make_prose)(seed, 20 + seed % 90)
        for seed in seeds
    ]


HELD_OUT_TEXTS = make_examples(range(1_000, 1_200))
HELD_OUT_LABELS = {doc_id: doc_id % 5 > 0 for doc_id in range(len(HELD_OUT_TEXTS))}


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + shift
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for shift in range(5)
    }
    return (
        *(len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or ""))),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


@pytest.fixture(scope="module")
def trees(spark):
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 5 > 0), 0) for doc_id in range(400)],
    )
    return fit_quality_trees(make_corpus(spark, make_examples(range(400))), labels_df)


def test_text_statistics_match_python_reference(spark, trees):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "b ",
        "\n",
        "\n",
        "\r",
        "\x0c",
        "é",
        "😀",
        "\u00a0",
        "\x1c",
        "#",
        "<|",
    ]
    texts = ["".join(rng.choices(parts[: 3 + i % 11], k=i)) for i in range(300)]
    result_df = apply_quality_rules(make_corpus(spark, texts), trees)
    expected = [(doc_id, *counts(text)) for doc_id, text in enumerate(texts)]
    assert to_multiset(result_df, "doc_id", *COUNTS, "base_failed") == to_multiset(
        expected
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_trees_reject_held_out_junk_that_passes_base_rules(spark, trees):
    result_df = apply_quality_rules(make_corpus(spark, HELD_OUT_TEXTS), trees)
    assert collect_as_dict(result_df, "doc_id", "kept") == HELD_OUT_LABELS
    assert not result_df.filter("NOT base_failed AND NOT kept").isEmpty()


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + 3 * (features[:, 0] - features[:, 1]) > 0
    ).astype(int)

    def compute_logit_deltas(forest, feature_index):
        sweeps = rng.random((40, 1, 3)).repeat(50, axis=1)
        sweeps[..., feature_index] = np.linspace(0, 1, 50)
        return np.diff(forest.logits(sweeps.reshape(-1, 3)).reshape(40, 50))

    unconstrained, constrained = (
        fit_forest(features, labels, np.array(signs))
        for signs in ([0, 0, 0], [1, -1, 0])
    )
    assert ((unconstrained.logits(features) > 0) == labels).mean() > 0.95
    assert (
        compute_logit_deltas(unconstrained, 0).min()
        < 0
        <= compute_logit_deltas(constrained, 0).min()
    )
    assert (
        compute_logit_deltas(unconstrained, 1).max()
        > 0
        >= compute_logit_deltas(constrained, 1).max()
    )
    assert (
        compute_logit_deltas(constrained, 2).min()
        < 0
        < compute_logit_deltas(constrained, 2).max()
    )


def test_rules_handle_edge_case_rows_and_labels(spark):
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0, 0), (6, 1, 0), (6, 0, 0), (7, None, 0), (None, 1, 0)],
    )
    result_df = apply_quality_rules(
        make_edge_case_corpus(spark),
        fit_quality_trees(make_edge_case_corpus(spark), labels_df),
    )
    expected = [(doc_id, *counts(text)) for doc_id, text, *_ in make_edge_case_rows()]
    assert to_multiset(result_df, "doc_id", *COUNTS, "base_failed") == to_multiset(
        expected
    )
    assert preserves_extra_columns(result_df, "kept")


def test_only_base_rules_reject_rows_without_training_labels(spark):
    trees = fit_quality_trees(make_corpus(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert apply_quality_rules(make_corpus(spark, []), trees).isEmpty()
    assert (
        apply_quality_rules(make_corpus(spark, HELD_OUT_TEXTS), trees)
        .filter("kept = base_failed")
        .isEmpty()
    )


def test_estimates_labeling_function_accuracies_from_agreement():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = true_labels * np.where(rng.random((40_000, 4)) < accuracies, 1, -1)
    patterns = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_accuracies(*patterns) == pytest.approx(accuracies, abs=0.02)


def test_scorer_classifies_held_out_texts_without_training_labels(spark):
    scorer = fit_quality_scorer(
        make_corpus(spark, make_examples(range(800))), max_examples=400
    )
    scored_df = score_quality(make_corpus(spark, HELD_OUT_TEXTS), scorer)
    assert collect_as_dict(scored_df, "doc_id", "kept") == HELD_OUT_LABELS


def test_scorer_handles_edge_case_rows(spark):
    scored_df = score_quality(
        make_edge_case_corpus(spark), fit_quality_scorer(make_edge_case_corpus(spark))
    )
    scores = collect_as_dict(scored_df, "doc_id", "quality_score")
    assert scored_df.filter("quality_score BETWEEN 0 AND 1").count() == len(
        make_edge_case_rows()
    )
    assert scores[1] == scores[2]
    assert preserves_extra_columns(scored_df, "kept")


def test_scorer_fitted_on_empty_input_returns_neutral_score(spark):
    scorer = fit_quality_scorer(make_corpus(spark, []))
    assert score_quality(make_corpus(spark, []), scorer).isEmpty()
    assert (
        score_quality(make_corpus(spark, ["text"]), scorer).first().quality_score == 0.5
    )
