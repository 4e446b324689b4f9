"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a short vector of latent factors. A text's score combines its term
weights with the pairwise inner products of those vectors. This captures interactions between terms
that are harmless on their own, such as the name of a group and a mild insult.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.errors import require_range
from rollbook.llm.arrays import (
    distinct,
    from_list_array,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sigmoid,
    segment_sums,
    to_list_array,
)
from rollbook.llm.texts import (
    ALPHANUMERIC,
    TextBuffer,
    WordSpans,
    map_text_blocks,
    string_hashes,
)
from rollbook.llm.training import Adam, collect_examples, labelled_sample
from rollbook.sources.scratch import scoped_scratch_tables

# Word prefixes of these byte lengths are also terms, to cover forms missing from the training data.
_STEM_BYTE_LENGTHS = range(4, 11)
_INVISIBLE_CHARS = regex.compile(r"\p{Default_Ignorable_Code_Point}+")
_NON_ASCII_SEPARATORS = regex.compile(r"[^\x00-\x7F\p{L}\p{M}\p{N}]+")
_FILTER_BITS = 18
_TRAINING_STEPS = 150
_WEIGHT_PENALTY = 0.5
_FACTOR_PENALTY = 1.5


class Vocabulary:
    """The sorted term hashes that a model uses as features."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self._may_know = np.zeros(1 << _FILTER_BITS, bool)
        self._may_know[self.hashes >> (64 - _FILTER_BITS)] = True

    def find(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of each text's distinct in-vocabulary terms, and the per-text offsets."""
        hashes, offsets = _term_hashes(texts)
        candidates = np.flatnonzero(self._may_know[hashes >> (64 - _FILTER_BITS)])
        term_ids = np.searchsorted(self.hashes, hashes[candidates])
        in_vocab = self.hashes.take(term_ids, mode="clip") == hashes[candidates]
        return distinct(
            term_ids[in_vocab].astype(np.int32),
            np.searchsorted(candidates[in_vocab], offsets),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine; ``factors`` has shape ``(n_factors, n_terms)``."""

    vocabulary: Vocabulary
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: TextBuffer) -> pa.Array:
        """Return the probability that each text is toxic."""
        logits, _ = self.forward(*self.vocabulary.find(texts))
        return pa.array(sigmoid(logits))

    def forward(
        self, term_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logit and the sums of its terms' factors.

        Terms are binary features, so a long text does not dilute an insult. The number of pairs
        grows quadratically, so the interaction sum is divided by the number of terms.
        """
        factor_sums = np.zeros((len(self.factors), len(offsets) - 1))
        for factor_sum, factor in zip(factor_sums, self.factors, strict=True):
            factor_sum[:] = segment_sums(factor[term_ids], offsets, float)
        sum_squares = segment_sums(
            (self.factors**2).sum(axis=0)[term_ids], offsets, float
        )
        interactions = (
            0.5
            * ((factor_sums**2).sum(axis=0) - sum_squares)
            / np.maximum(np.diff(offsets), 1)
        )
        return (
            self.bias
            + segment_sums(self.weights[term_ids], offsets, float)
            + interactions,
            factor_sums,
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 2_048,
    n_factors: int = 4,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents; see ``labelled_sample``.

    Spark counts the sample's terms and selects the top ``max_terms`` by information gain, breaking
    ties by the smaller hash. Examples are collected as term ids rather than text. With no labelled
    documents, the model scores every text as 0.1.
    """
    require_range("max_terms", max_terms, 1, 1 << 16)
    with scoped_scratch_tables(documents.sparkSession) as materialize:
        sample = materialize(labelled_sample(documents, labels, label, max_examples))
        vocabulary = _select_informative_terms(sample, max_terms)
        term_ids = map_text_blocks(
            lambda texts: to_list_array(*vocabulary.find(texts)), "array<int>"
        )
        examples = collect_examples(
            sample, max_examples, term_ids.alias("terms"), "label"
        )
    return _fit_factorization_machine(
        vocabulary,
        *from_list_array(examples["terms"]),
        examples["label"].to_numpy(),
        n_factors,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed from the full text and no other column.

    Words are runs of letters and digits in any script. Case, invisible characters and variants
    such as full-width letters do not affect the score. Null and empty texts score the same as a
    text with no in-vocabulary terms.
    """
    return documents.withColumn("toxicity", map_text_blocks(model.score, "double"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    return documents.filter(map_text_blocks(model.score, "double") < threshold)


def _term_hashes(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash followed by its stem hashes, and the per-text offsets."""
    normalized = TextBuffer(list(map(_normalize_text, texts.items)))
    words = WordSpans(normalized, ALPHANUMERIC)
    word_lengths = words.stops - words.starts
    n_terms = 1 + np.clip(
        word_lengths - _STEM_BYTE_LENGTHS.start, 0, len(_STEM_BYTE_LENGTHS)
    )
    offsets = counts_to_offsets(n_terms)
    lengths = concat_ranges(_STEM_BYTE_LENGTHS.start - 1, n_terms)
    is_stem = lengths >= _STEM_BYTE_LENGTHS.start
    lengths[offsets[:-1]] = word_lengths
    # Add 1 to stem hashes so that they do not collide with whole words of the same spelling.
    hashes = (
        string_hashes(normalized.data, words.starts.repeat(n_terms), lengths) + is_stem
    )
    return hashes, offsets[words.offsets]


def _normalize_text(text: bytes) -> bytes:
    """Strip invisible characters, apply NFKC and case folding, and blank non-ASCII separators."""
    if text.isascii():
        return text.lower()
    visible = _INVISIBLE_CHARS.sub("", text.decode(errors="replace"))
    return _NON_ASCII_SEPARATORS.sub(
        " ", unicodedata.normalize("NFKC", visible).casefold()
    ).encode()


def _select_informative_terms(sample: DataFrame, max_terms: int) -> Vocabulary:
    """Select the terms with the highest information gain among those in at least two texts."""
    n_texts, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    terms = map_text_blocks(
        lambda texts: to_list_array(*distinct(*_term_hashes(texts))), "array<bigint>"
    )
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    top_terms = (
        sample.select(F.explode(terms).alias("term"), "label")
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
        .filter(doc_freq >= 2)
        .orderBy(
            _entropy(toxic_freq, doc_freq)
            + _entropy(n_toxic - toxic_freq, n_texts - doc_freq),
            "term",
        )
        .limit(max_terms)
    )
    return Vocabulary(top_terms.toArrow()["term"].to_numpy().view(np.uint64))


def _entropy(n_toxic: Column, n_texts: Column) -> Column:
    def xlogx(count: Column) -> Column:
        return count * F.ln(F.greatest(count, F.lit(1)))

    return xlogx(n_texts) - xlogx(n_toxic) - xlogx(n_texts - n_toxic)


def _fit_factorization_machine(
    vocabulary: Vocabulary,
    term_ids: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    n_factors: int,
) -> ToxicityModel:
    """Minimize the log loss, with an L1 penalty on the weights and an L2 penalty on the factors."""
    n_terms = len(vocabulary.hashes)
    prior = (labels.sum() + 0.1) / (len(labels) + 1)
    bias = Adam(np.log([prior / (1 - prior)]), rate=0.3)
    weights = Adam(np.zeros(n_terms), rate=0.5, l1=_WEIGHT_PENALTY)
    factors = Adam(
        np.random.default_rng(0).normal(0, 0.05, (n_factors, n_terms)), rate=0.2
    )
    model = ToxicityModel(vocabulary, bias.values, weights.values, factors.values)
    text_ids = offsets_to_segment_ids(offsets)
    term_counts = np.maximum(np.diff(offsets), 1)
    term_ids = term_ids.astype(np.int64)

    def sum_by_term(text_values: np.ndarray) -> np.ndarray:
        return np.bincount(term_ids, text_values[text_ids], n_terms)

    for _ in range(_TRAINING_STEPS):
        logits, factor_sums = model.forward(term_ids, offsets)
        errors = sigmoid(logits) - labels
        gradients = (
            _FACTOR_PENALTY - sum_by_term(errors / term_counts)
        ) * model.factors
        for gradient, factor_sum in zip(gradients, factor_sums, strict=True):
            gradient += sum_by_term(errors / term_counts * factor_sum)
        bias.step(errors.sum(keepdims=True))
        weights.step(sum_by_term(errors))
        factors.step(gradients)
    return model
