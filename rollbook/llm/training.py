"""Shared classifier training utilities: bounded sampling of labelled texts and an optimizer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.errors import require_range
from rollbook.sources.scratch import write_scratch_table, scoped_scratch_tables

MAX_TRAINING_EXAMPLES = 1_000_000


def uniform_hash(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudo-random value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` document ids, sampled by hash.

    ``labels`` needs a ``doc_id`` and a 0/1 column named by ``label_col``. Rows with a null in
    either are ignored, and conflicting labels for an id resolve to 1. Only the sampled ids are
    broadcast, which avoids shuffling the corpus. Identical examples are deduplicated.
    """
    require_range("max_examples", max_examples, 1, MAX_TRAINING_EXAMPLES)
    valid_labels = (
        labels.select(
            "doc_id", F.col(label_col).cast("boolean").cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    with scoped_scratch_tables(documents.sparkSession) as materialize:
        valid_labels, sample_key = materialize(valid_labels), uniform_hash("doc_id")
        # Pre-filter so that tasks emit only rows whose key is low enough to plausibly be sampled.
        candidates = valid_labels.filter(
            sample_key * valid_labels.count() < 2 * max_examples + 100
        )
        sampled_labels = write_scratch_table(
            candidates.orderBy(sample_key, "doc_id").limit(max_examples)
        )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples.select("text", "label").distinct()


def collect_examples(
    sample: DataFrame, max_examples: int, *columns: Column | str
) -> pa.Table:
    """Collect ``columns`` for at most ``max_examples`` sampled rows, in a deterministic order."""
    keyed_sample = sample.select(uniform_hash(*sample.columns).alias("_draw"), *columns)
    return keyed_sample.orderBy("_draw").limit(max_examples).toArrow()


class Adam:
    """An Adam-style optimizer for one parameter array, with per-parameter learning rates."""

    def __init__(self, values: np.ndarray, rate: float, l1: float = 0.0):
        self.values = values
        self._rate, self._l1 = rate, l1
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Update the parameters in place, then apply soft thresholding for the ``l1`` penalty."""
        self._steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.1 * (gradient**2 - self._square)
        # An epsilon of 1 reduces this to plain gradient descent near the optimum, so it converges.
        rates = self._rate / (1 + np.sqrt(self._square / (1 - 0.9**self._steps)))
        self.values -= rates * self._mean
        self.values -= np.clip(self.values, -rates * self._l1, rates * self._l1)
