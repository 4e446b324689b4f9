"""A weakly supervised quality classifier (based on Ratner et al., "Data programming", 2016).

Heuristic labelling functions vote on each document or abstain. Expectation-maximization estimates
their accuracies from their agreement across the corpus, with no ground-truth labels. The posterior
labels then train a linear model over hashed features, which also scores documents on which every
labeller abstains.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.errors import require_range
from rollbook.llm.arrays import (
    from_list_array,
    offsets_to_segment_ids,
    mix64,
    sigmoid,
    segment_sums,
    to_list_array,
    to_struct_array,
)
from rollbook.llm.frames import with_derived_columns
from rollbook.llm.text_statistics import Statistics, compute_text_statistics
from rollbook.llm.texts import NOT_SPACE, TextBuffer, WordSpans, map_text_blocks
from rollbook.llm.training import (
    MAX_TRAINING_EXAMPLES,
    Adam,
    collect_examples,
    uniform_hash,
)

# A labelling function returns 1 for high quality, -1 for low quality and 0 to abstain.
Labeller = Callable[[Statistics], np.ndarray]

LABELLERS: Mapping[str, Labeller] = {
    "many_symbols": lambda s: -1 * (s["symbols_per_word"] > 0.1),
    "few_letters": lambda s: -1 * (s["letter_share"] < 0.8),
    "capitals": lambda s: -1 * ((s["capital_share"] > 0.3) & (s["n_words"] >= 3)),
    "exclamations": lambda s: -1 * (s["exclamations_per_word"] > 0.2),
    "stutter": lambda s: -1 * (s["stutter_share"] > 0.2),
    "repeated_runs": lambda s: -1 * (s["repeat_share"] > 0.6),
    "repeated_lines": lambda s: -1 * (s["dup_line_share"] > 0.4),
    "poor_vocabulary": lambda s: -1 * (s["distinct_share"] < 0.15),
    "no_sentences": lambda s: -1
    * ((s["sentence_line_share"] < 0.3) & (s["n_words"] >= 30)),
    "plain_sentences": lambda s: (
        (s["sentence_line_share"] > 0.6)
        & (s["symbols_per_word"] < 0.02)
        & (s["repeat_share"] < 0.5)
    ),
    "varied_words": lambda s: (
        (s["distinct_share"] > 0.25)
        & (s["stutter_share"] < 0.1)
        & (s["letter_share"] > 0.92)
    ),
}

_HASH_BITS = 18
_STATISTIC_BINS = 4
_STATISTIC_VALUE = 0.25
# Accuracy prior: each labeller starts with pseudo-counts of 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_EM_STEPS = 200
_TRAINING_STEPS = 80
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class QualityScorer:
    """A linear model over hashed features, with the estimated accuracies of its labellers."""

    weights: np.ndarray
    accuracies: dict[str, float]

    def score(self, texts: TextBuffer) -> pa.Array:
        """Return the probability that each text is high quality."""
        buckets, values, offsets = _extract_features(
            texts, compute_text_statistics(texts)
        )
        return pa.array(
            sigmoid(segment_sums(self.weights[buckets] * values, offsets, float))
        )


def fit_quality_scorer(
    documents: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    max_examples: int = 10_000,
) -> QualityScorer:
    """Estimate labeller accuracies on all documents, then train on at most ``max_examples``.

    Vote patterns are counted in Spark, so the size of the collected counts is bounded by the
    number of labellers. With no documents, the model scores every text as 0.5.
    """
    require_range("the number of labellers", len(labellers), 1, 13)
    require_range("max_examples", max_examples, 1, MAX_TRAINING_EXAMPLES)
    rules = list(labellers.values())
    votes = map_text_blocks(
        lambda texts: _apply_labellers(rules, compute_text_statistics(texts)),
        "array<tinyint>",
    )
    patterns = (
        documents.select(votes.alias("votes")).groupBy("votes").count().orderBy("votes")
    )
    patterns = patterns.toArrow()
    counts = patterns["count"].to_numpy()
    accuracies = estimate_accuracies(_to_vote_matrix(patterns["votes"], rules), counts)

    sample_key = uniform_hash("doc_id", "text") * int(counts.sum())
    sample = documents.filter(sample_key < max_examples).select("text").distinct()
    example_struct = map_text_blocks(
        partial(_build_training_examples, rules),
        "votes array<tinyint>, buckets array<int>, values array<float>",
    )
    examples = collect_examples(
        sample, max_examples, example_struct.alias("of")
    ).flatten()
    posteriors = posterior(_to_vote_matrix(examples["of.votes"], rules), accuracies)
    buckets, offsets = from_list_array(examples["of.buckets"])
    weights = _train_logistic_regression(
        buckets, from_list_array(examples["of.values"])[0], offsets, posteriors
    )
    return QualityScorer(
        weights, dict(zip(labellers, accuracies.tolist(), strict=True))
    )


def score_quality(
    documents: DataFrame, scorer: QualityScorer, min_score: float = 0.5
) -> DataFrame:
    """Add a ``quality_score`` from 0 to 1 and a ``kept`` flag for scores of at least ``min_score``.

    Null texts are scored as empty strings.
    """
    return with_derived_columns(
        documents,
        map_text_blocks(scorer.score, "double"),
        lambda score: {"quality_score": score, "kept": score >= min_score},
    )


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeller's accuracy, excluding abstentions, from vote patterns and counts.

    Assumes that labellers make independent errors and are better than chance.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_EM_STEPS):
        n_positive = counts * posterior(votes, accuracies)
        n_correct = n_positive @ (votes > 0) + (counts - n_positive) @ (votes < 0)
        estimate = (n_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES)
        accuracies = np.clip(estimate, 0.5, 0.99)
    return accuracies


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability of high quality for each vote pattern, or 0.5 if all abstain."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def _apply_labellers(rules: list[Labeller], statistics: Statistics) -> pa.Array:
    votes = np.sign(
        np.column_stack([rule(statistics) for rule in rules]).astype(np.int8)
    )
    return to_list_array(votes.ravel(), np.arange(len(votes) + 1) * len(rules))


def _to_vote_matrix(vote_lists: pa.ChunkedArray, rules: list[Labeller]) -> np.ndarray:
    return from_list_array(vote_lists)[0].reshape(-1, len(rules))


def _extract_features(
    texts: TextBuffer, statistics: Statistics
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash words and coarsely binned statistics into sparse features (buckets, values, offsets)."""
    words = WordSpans(texts, NOT_SPACE)
    scaled_stats = (
        np.log1p(20 * np.column_stack(list(statistics.values()))) * _STATISTIC_BINS / 2
    )
    stat_ids = np.arange(len(statistics), dtype=np.uint64)
    stat_hashes = mix64((scaled_stats.astype(np.uint64) << 8) + stat_ids).ravel()
    # Words and statistics each get half the buckets, so rare words cannot collide with statistics.
    half = 1 << _HASH_BITS - 1
    word_keys = (
        offsets_to_segment_ids(words.offsets) << _HASH_BITS
    ) + words.hashes().view(np.int64) % half
    stat_keys = (np.arange(len(texts)).repeat(len(statistics)) << _HASH_BITS) + half
    stat_keys += stat_hashes.view(np.int64) % half
    keys, counts = np.unique(np.append(word_keys, stat_keys), return_counts=True)
    text_ids = keys >> _HASH_BITS
    buckets = keys % (2 * half)
    values = np.where(
        buckets < half, counts / np.maximum(words.counts[text_ids], 1), _STATISTIC_VALUE
    )
    return buckets, values, np.searchsorted(text_ids, np.arange(len(texts) + 1))


def _build_training_examples(rules: list[Labeller], texts: TextBuffer) -> pa.Array:
    statistics = compute_text_statistics(texts)
    buckets, values, offsets = _extract_features(texts, statistics)
    return to_struct_array(
        votes=_apply_labellers(rules, statistics),
        buckets=to_list_array(buckets.astype(np.int32), offsets),
        values=to_list_array(values.astype(np.float32), offsets),
    )


def _train_logistic_regression(
    buckets: np.ndarray, values: np.ndarray, offsets: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on soft labels, weighting each example by label confidence."""
    weights = Adam(np.zeros(1 << _HASH_BITS), rate=0.3)
    confidence = np.abs(2 * posteriors - 1)
    feature_counts = np.diff(offsets)
    buckets = buckets.astype(int)
    for _ in range(_TRAINING_STEPS):
        probabilities = sigmoid(
            segment_sums(weights.values[buckets] * values, offsets, float)
        )
        errors = (confidence * (probabilities - posteriors)).repeat(feature_counts)
        weights.step(
            np.bincount(buckets, errors * values, 1 << _HASH_BITS)
            + _L2_PENALTY * weights.values
        )
    return weights.values.astype(np.float32)
