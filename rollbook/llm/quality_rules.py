"""Quality filtering with two fixed heuristics and boosted trees trained on labelled documents."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rollbook.llm.arrays import from_list_array, sigmoid, to_list_array, to_struct_array
from rollbook.llm.boosted_trees import Forest, fit_forest
from rollbook.llm.frames import with_derived_columns
from rollbook.llm.text_statistics import Statistics, compute_text_statistics
from rollbook.llm.texts import TextBuffer, map_text_blocks
from rollbook.llm.training import collect_examples, labelled_sample

# Model features and their monotonic constraints: 1 is non-decreasing, -1 is non-increasing and 0 is
# unconstrained. These hold regardless of the labels, so adding junk cannot bypass the model.
FEATURES = {
    "n_words": 1,
    "word_length": 0,
    "line_length": 0,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "repeat_share": -1,
    "stutter_share": -1,
    "distinct_share": 1,
    "letter_share": 1,
    "capital_share": -1,
    "digit_share": -1,
    "dup_line_share": -1,
    "sentence_line_share": 1,
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_quality_trees(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 20_000,
) -> Forest:
    """Fit boosted trees on at most ``max_examples`` labelled documents; see ``labelled_sample``.

    If there are no labelled documents, the model accepts every text.
    """
    sample = labelled_sample(documents, labels, label, max_examples)
    features = map_text_blocks(_extract_features, "array<double>").alias("features")
    examples = collect_examples(sample, max_examples, features, "label")
    feature_matrix = from_list_array(examples["features"])[0].reshape(-1, len(FEATURES))
    return fit_forest(
        feature_matrix, examples["label"].to_numpy(), np.array(list(FEATURES.values()))
    )


def apply_quality_rules(
    documents: DataFrame,
    trees: Forest,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``COUNTS`` columns, ``base_failed``, ``kept`` and ``quality_score``.

    Counts come from ``compute_text_statistics``. A text fails the base rules if it has fewer than
    ``min_words`` words or more than ``max_repeat_percent`` of its words are in repeated sequences.
    Otherwise it is kept if its model score is at least ``min_score``. Null or empty texts have
    all-zero counts and fail.
    """

    def build_quality_columns(metrics: Column) -> dict[str, Column]:
        n_words = metrics["n_words"]
        score = metrics["score"]
        is_repetitive = 100 * metrics["n_repeat_words"] > max_repeat_percent * n_words
        base_failed = (n_words < min_words) | is_repetitive
        flags = {
            "base_failed": base_failed,
            "kept": ~base_failed & (score >= min_score),
        }
        return {
            **{name: metrics[name] for name in COUNTS},
            **flags,
            "quality_score": score,
        }

    count_fields = ", ".join(f"{name} bigint" for name in COUNTS)
    quality_metrics = map_text_blocks(
        partial(_score_texts, trees), f"{count_fields}, score double"
    )
    return with_derived_columns(documents, quality_metrics, build_quality_columns)


def _build_feature_matrix(statistics: Statistics) -> np.ndarray:
    return np.column_stack([statistics[name] for name in FEATURES])


def _extract_features(texts: TextBuffer) -> pa.Array:
    offsets = np.arange(len(texts) + 1) * len(FEATURES)
    return to_list_array(
        _build_feature_matrix(compute_text_statistics(texts)).ravel(), offsets
    )


def _score_texts(trees: Forest, texts: TextBuffer) -> pa.Array:
    statistics = compute_text_statistics(texts)
    scores = sigmoid(trees.logits(_build_feature_matrix(statistics)))
    return to_struct_array(**{name: statistics[name] for name in COUNTS}, score=scores)
