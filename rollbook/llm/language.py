"""Compression-based language identification.

Each language has a Zstandard dictionary made of raw sample text. A document compresses best with
the dictionary that covers the most of its words and syllables.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.errors import require_range
from rollbook.llm.arrays import to_struct_array
from rollbook.llm.frames import with_derived_columns
from rollbook.llm.texts import TextBuffer, iter_text_blocks
from rollbook.llm.training import uniform_hash

UNDETERMINED = "und"
_EXCERPT_CHARS = 256
_OVERSAMPLING_FACTOR = 4
# Limit the number of dictionaries because they are broadcast.
_MAX_LANGUAGES = 500
# A long text soon matches itself better than any dictionary, so it is compressed in parts.
_PART_BYTES = 2_048
# Zstandard stores a part raw unless it saves several bytes, which would hide small differences.
_COMPRESSIBLE_PADDING = b"\0" * 64
_LETTER = regex.compile(r"\p{L}")
_IGNORED_BYTES = (string.digits + string.punctuation).encode()
_IGNORED_TO_SPACE = bytes.maketrans(_IGNORED_BYTES, b" " * len(_IGNORED_BYTES))
# Allow four-byte matches, with hash tables large enough to index every dictionary position.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 2,
    "hash_log": 18,
}


def fit_dictionaries(
    documents: DataFrame, excerpts_per_language: int = 400
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each non-null ``lang``, most frequent language first.

    Each dictionary holds one 256-character excerpt from each of up to ``excerpts_per_language``
    distinct texts that contain a letter. Texts and offsets are sampled by hash, so the result is
    deterministic.
    """
    require_range("excerpts_per_language", excerpts_per_language, 1, 1_000)
    labelled = documents.filter(F.isnotnull("lang"))
    by_frequency = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    counts = dict(by_frequency.take(_MAX_LANGUAGES + 1))
    require_range("the number of languages", len(counts), 0, _MAX_LANGUAGES)
    if not counts:
        return {}

    # Take a stratified sample before the shuffle, so even common languages contribute few rows.
    sample_size = _OVERSAMPLING_FACTOR * excerpts_per_language
    fractions = F.map_from_arrays(
        F.lit(list(counts)), F.lit([sample_size / n for n in counts.values()])
    )
    sample_hash = uniform_hash("text")
    start = (
        f"int(1 + pmod(xxhash64(text), greatest(length(text) - {_EXCERPT_CHARS}, 1)))"
    )
    excerpt = F.expr(f"binary(substring(text, {start}, {_EXCERPT_CHARS}))")
    sampled = labelled.filter(
        (sample_hash < fractions[F.col("lang")]) & F.col("text").rlike(_LETTER.pattern)
    )
    excerpts_by_lang: dict[str, list[bytes]] = {lang: [] for lang in counts}
    for lang, _, content in sorted(
        sampled.select("lang", sample_hash, excerpt).distinct().collect()
    ):
        excerpts_by_lang[lang].append(_normalize_text(content.decode(errors="replace")))
    return {
        lang: b"".join(excerpts[:excerpts_per_language])
        for lang, excerpts in excerpts_by_lang.items()
        if excerpts
    }


def identify_language(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``best_language``, ``margin``, ``confidence`` and ``language`` based on the full text.

    ``best_language`` has the smallest compressed size, with ties going to the earlier dictionary.
    ``margin`` is the fraction of bytes it saves over the runner-up, and ``confidence`` is its
    probability, from 0 to 1. ``language`` is the best language, or ``und`` if the margin is below
    ``min_margin``. Both language columns are ``und`` if the text is null or has no letters, or if
    there are no dictionaries.
    """

    @F.arrow_udf("best_language string, margin double, confidence double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(dictionaries or {UNDETERMINED: b""})
        for batch in batches:
            for _, texts in iter_text_blocks(batch):
                yield classifier.classify(texts)

    def derive_columns(prediction: Column) -> dict[str, Column]:
        accepted = F.when(
            prediction["margin"] >= min_margin, prediction["best_language"]
        )
        fields = {
            name: prediction[name] for name in ("best_language", "margin", "confidence")
        }
        return {**fields, "language": accepted.otherwise(UNDETERMINED)}

    return with_derived_columns(
        documents, classify(F.col("text").cast("binary")), derive_columns
    )


def _normalize_text(text: str) -> bytes:
    """Remove case, ASCII digits and punctuation, which reflect style more than language."""
    return b" ".join(
        [b"", *text.casefold().encode().translate(_IGNORED_TO_SPACE).split(), b""]
    )


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = np.array(list(dictionaries), object)
        self._compressors = [
            _build_compressor(content) for content in dictionaries.values()
        ]

    def classify(self, texts: TextBuffer) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in texts.items]
        sizes = np.array([self._sizes(_normalize_text(text)) for text in decoded])
        sorted_sizes = np.sort(np.column_stack([sizes, np.full(len(texts), np.inf)]))
        # Sizes are noisy code lengths, so a byte saved counts as one bit of evidence, not eight.
        confidence = 1 / np.exp2(sorted_sizes[:, :1] - sorted_sizes).sum(axis=1)
        has_letter = [bool(_LETTER.search(text)) for text in decoded]
        best = np.where(has_letter, self._languages[sizes.argmin(axis=1)], UNDETERMINED)
        is_known = best != UNDETERMINED
        return to_struct_array(
            best_language=pa.array(best, pa.string()),
            margin=is_known * (1 - sorted_sizes[:, 0] / sorted_sizes[:, 1]),
            confidence=is_known * confidence,
        )

    def _sizes(self, text: bytes) -> list[int]:
        starts = range(0, len(text), _PART_BYTES)
        parts = [
            text[start : start + _PART_BYTES] + _COMPRESSIBLE_PADDING
            for start in starts
        ]
        return [
            sum(map(len, map(compressor.compress, parts)))
            for compressor in self._compressors
        ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=20, chain_log=18, **_COMPRESSION_PARAMS
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
