"""License notice detection using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to its positions in the license templates. A
hit votes for the diagonal ``document position - template position``. Hits from the same notice
share a diagonal, and an inserted or deleted word shifts later hits to an adjacent one. Nearby
diagonals are therefore merged, and the span they cover is aligned against the template.

Each hit includes a few trailing context words, so alignment needs no second pass over the corpus
and only hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.errors import require_range
from rollbook.llm.arrays import offsets_to_segment_ids, to_list_array, to_struct_array
from rollbook.llm.license_templates import TEMPLATES
from rollbook.llm.texts import (
    ALPHANUMERIC,
    TextBuffer,
    WordSpans,
    ngram_hashes,
    map_text_blocks,
)

_NGRAM_WORDS = 3
# Shorter templates are treated as license names and must match exactly.
_MIN_NOTICE_WORDS = 12
# Maximum number of words that a single edit to a notice may insert or delete.
_MAX_SHIFT = 6
# Limit the total template size because templates are broadcast.
_MAX_TEMPLATE_WORDS = 1_000_000

_DOCUMENT_KEY = ("doc_id", "variant", "n_words")
_DOCUMENT_TEMPLATE_KEY = (*_DOCUMENT_KEY, "template", "template_length")


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected ``licenses`` for each input row.

    ``templates`` maps each license label to its wordings. Words are runs of ASCII letters, digits
    and non-ASCII characters; matching is case-insensitive for ASCII only. Each match contains the
    zero-based ``first_word`` and ``last_word`` of its span, its ``label``, the ``wording`` index
    within that label, and a ``score``: the length of the longest common word subsequence divided
    by the span or template length, whichever is greater. Matches are sorted and may overlap. Null
    or empty texts have no matches. Null and duplicate ``doc_id`` values are preserved.
    """
    index = _TemplateIndex(templates)
    hits = _find_ngram_hits(documents, index)
    spans = _merge_diagonals(_count_diagonal_votes(hits))
    return _aggregate_by_document(
        _score_spans(spans, index, min_score), index, min_score
    )


class _TemplateIndex:
    """Word hashes of the license templates, indexed in input order."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self.names = [
            (label, i) for label in templates for i in range(len(templates[label]))
        ]
        texts = TextBuffer([templates[label][i].encode() for label, i in self.names])
        self._words = WordSpans(texts.lower(), ALPHANUMERIC)
        self._hashes = self._words.hashes()
        require_range(
            "the number of template words", len(self._hashes), 1, _MAX_TEMPLATE_WORDS
        )
        self.lengths = self._words.counts
        self.gram_lengths = sorted(
            {min(n, _NGRAM_WORDS) for n in self.lengths.tolist() if n}
        )
        self.words = to_list_array(self._hashes, self._words.offsets).to_pylist()

    def grams(self, spark: SparkSession) -> DataFrame:
        """Return one row per template n-gram, with its position in the template."""
        remaining = self._words.remaining()
        template_ids = offsets_to_segment_ids(self._words.offsets)
        template_length = self.lengths[template_ids]
        gram_length = np.minimum(template_length, _NGRAM_WORDS)
        ngrams = pa.table(
            {
                "gram": ngram_hashes(self._hashes, remaining, _NGRAM_WORDS).view(
                    np.int64
                ),
                "gram_length": gram_length,
                "template": template_ids,
                "template_length": template_length,
                "template_place": template_length - remaining,
            }
        )
        return spark.createDataFrame(ngrams.filter(remaining >= gram_length))


def _hash_words(gram_lengths: Sequence[int], texts: TextBuffer) -> pa.Array:
    """Return each text's word hashes and its n-gram hashes for every position and length."""
    words = WordSpans(texts.lower(), ALPHANUMERIC)
    hashes = words.hashes()
    remaining = words.remaining()
    ngrams = [
        ngram_hashes(hashes, remaining, n) * (remaining >= n) for n in gram_lengths
    ]
    return to_struct_array(
        words=to_list_array(hashes, words.offsets),
        grams=to_list_array(
            np.stack(ngrams, axis=1).ravel(), words.offsets * len(ngrams)
        ),
    )


def _find_ngram_hits(documents: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Return n-grams that match a template, plus one null-template sentinel per input row."""
    hash_words = partial(_hash_words, index.gram_lengths)
    ngrams = documents.select(
        "doc_id",
        F.xxhash64("text").alias("variant"),
        map_text_blocks(hash_words, "words array<bigint>, grams array<bigint>").alias(
            "hashed"
        ),
    ).selectExpr(
        "doc_id",
        "variant",
        "hashed.words",
        "posexplode(concat(array(0L), hashed.grams)) AS (gram_no, gram)",
    )
    context_sql = f"slice(words, greatest(place, 0) + 1, gram_length + {_MAX_SHIFT})"
    return (
        ngrams.join(F.broadcast(index.grams(documents.sparkSession)), "gram", "left")
        .filter("template IS NOT NULL OR gram_no = 0")
        .withColumn("place", F.expr(f"(gram_no - 1) DIV {len(index.gram_lengths)}"))
        .withColumns(
            {"n_words": F.size("words").cast("bigint"), "words": F.expr(context_sql)}
        )
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Count hits per diagonal. All later steps reuse this partitioning by document."""
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    return (
        hits.repartition("doc_id", "variant")
        .groupBy(*_DOCUMENT_TEMPLATE_KEY, diagonal)
        .agg(
            F.count("*").alias("votes"),
            F.min("place").alias("first_word"),
            F.expr("max(place + gram_length - 1) AS last_word"),
            F.expr(
                "collect_set(struct(place, words)) FILTER (WHERE gram_no > 0) AS seen"
            ),
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_DOCUMENT_TEMPLATE_KEY).orderBy("diagonal")
    max_gap = F.when(
        F.col("template_length") >= _MIN_NOTICE_WORDS, _MAX_SHIFT
    ).otherwise(0)
    starts_new_span = F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
    return (
        diagonals.withColumn("stands_apart", starts_new_span)
        .withColumn("span_no", F.count_if("stands_apart").over(window))
        .groupBy(*_DOCUMENT_TEMPLATE_KEY, "span_no")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.flatten(F.collect_list("seen")).alias("seen"),
        )
    )


def _score_spans(
    spans: DataFrame, index: _TemplateIndex, min_score: float
) -> DataFrame:
    """Score spans against their templates, pruning any with too few hits to reach ``min_score``."""
    template_words = index.words

    @F.arrow_udf("double")
    def align(template: pa.Array, last_word: pa.Array, span_hits: pa.Array) -> pa.Array:
        rows = zip(
            template.to_pylist(),
            last_word.to_pylist(),
            span_hits.to_pylist(),
            strict=True,
        )
        scores = [
            (
                None
                if idx is None
                else _similarity(template_words[idx], _span_words(hits, last))
            )
            for idx, last, hits in rows
        ]
        return pa.array(scores, pa.float64())

    max_words = F.col("votes") * (_NGRAM_WORDS + _MAX_SHIFT)
    is_candidate = F.isnull("template") | (
        max_words >= min_score * F.col("template_length")
    )
    return spans.filter(is_candidate).withColumn(
        "score", align("template", "last_word", "seen")
    )


def _span_words(hits: list[dict], last_word: int) -> list[int | None]:
    """Reconstruct a span's word hashes from its hits, with None at uncovered positions."""
    word_by_pos = {
        pos: word for hit in hits for pos, word in enumerate(hit["words"], hit["place"])
    }
    return [word_by_pos.get(pos) for pos in range(min(word_by_pos), last_word + 1)]


def _similarity(template: Sequence[int], span: Sequence[int | None]) -> float:
    """Return the bit-parallel longest common subsequence length, normalized by the longer input."""
    position_masks: dict[int | None, int] = {}
    for pos, word in enumerate(template):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    unmatched = full_mask = (1 << len(template)) - 1
    for word in span:
        matches = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return (len(template) - unmatched.bit_count()) / max(len(template), len(span))


def _aggregate_by_document(
    spans: DataFrame, index: _TemplateIndex, min_score: float
) -> DataFrame:
    labels, wordings = (
        F.lit(list(values)) for values in zip(*index.names, strict=True)
    )
    template_id = F.col("template").cast("int")
    match = F.struct(
        "first_word",
        "last_word",
        F.get(labels, template_id).alias("label"),
        F.get(wordings, template_id).alias("wording"),
        "score",
    )
    aggregated = spans.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.when(F.col("score") >= min_score, match))).alias(
            "licenses"
        ),
        F.expr("sum(votes) FILTER (WHERE template IS NULL) AS input_rows"),
    )
    exploded = aggregated.withColumn("copy", F.expr("explode(sequence(1, input_rows))"))
    return exploded.select("doc_id", "n_words", "licenses")
