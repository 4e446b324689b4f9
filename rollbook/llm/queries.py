"""Predefined corpus queries, each taking a SparkSession and a data directory.

The directory contains the tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic) for a subset of the documents, and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import (
    bpe,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality_rules,
    repeats,
    top_k,
    toxicity,
    weak_labels,
)
from rollbook.llm.license_templates import TEMPLATES
from rollbook.sources.filesystem import escape_glob
from rollbook.sources.tables import repartition_if_small, table_path

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
_LICENSE_NAMES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet using its stored schema."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def word_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the end-of-word BPE tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def train_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out one of four folds."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(documents, labels.filter(~_in_fold(2, of=4)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    documents = _read_documents(spark, sf_dir)
    return toxicity.score_toxicity(
        documents, train_toxicity_model(documents, sf_dir)
    ).select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect licenses in each document. Base matches are MIT, Apache and GPL matched by name."""
    base_keys = [
        f"{label} {TEMPLATES[label].index(name)}"
        for label, name in _LICENSE_NAMES.items()
    ]
    base_matches = F.filter(
        "licenses", lambda m: F.concat_ws(" ", m.label, m.wording).isin(base_keys)
    )
    return (
        licenses.scan_licenses(_read_documents(spark, sf_dir))
        .withColumn("base", base_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.first_word) AS first_word",
            "array_max(base.first_word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
            "coalesce(array_max(licenses.score), 0D) AS score",
        )
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize what deduplicating passages of 100+ bytes removes and retains per document."""
    marked = repeats.mark_repeats(_read_documents(spark, sf_dir), min_bytes=100)
    retained_bytes = F.coalesce(
        repeats.bytes_outside_spans("text", F.col("repeats")), F.lit(b"")
    )
    return marked.select(
        "doc_id",
        F.expr("bigint(zeroifnull(octet_length(text))) AS n_bytes"),
        F.expr(
            "aggregate(repeats, 0L, (n, span) -> n + span.stop - span.start) AS n_removed"
        ),
        F.expr("bigint(size(repeats)) AS n_spans"),
        F.sha2(retained_bytes, 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", 256).alias("vector")
    )
    return top_k.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2, 3."""
    documents = _read_documents(spark, sf_dir)
    planned = mixing.plan_mix(
        documents, mixing.cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    return planned.select("doc_id", "size", "source_size", "target", "taken", "source")


def weak_label_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised classifier, without ground-truth labels."""
    documents = _read_documents(spark, sf_dir)
    scored = weak_labels.score_quality(
        documents, weak_labels.fit_quality_scorer(documents)
    )
    return scored.selectExpr(
        "doc_id", "quality_score AS score", "int(kept) AS predicted", "kept"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language; ``rejected`` flags unreliable, low-margin predictions."""
    documents = _read_documents(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    dictionaries = language.fit_dictionaries(documents.filter(~held_out))
    return language.identify_language(documents, dictionaries).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "margin",
        (F.col("language") == language.UNDETERMINED).alias("rejected"),
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer_path = word_tokenizer_file(tokenizer_dir)
    digests = bpe.round_trip_summary("token_ids", tokenizer_path).alias("digests")
    encoded = bpe.encode(_read_documents(spark, sf_dir), tokenizer_path)
    return encoded.select("doc_id", digests).select("doc_id", "digests.*")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and an 85% similarity threshold."""
    documents = _read_documents(spark, sf_dir)
    return near_duplicates.group_near_duplicates(documents, 3, percent=85).drop(
        "variant"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned rules."""
    documents = _read_documents(spark, sf_dir)
    labels = read_corpus_table(spark, sf_dir, "labels")
    trees = quality_rules.fit_quality_trees(documents, labels)
    scored = quality_rules.apply_quality_rules(documents, trees)
    return scored.select(
        "doc_id", *quality_rules.COUNTS, "base_failed", "kept", "quality_score"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_corpus_table(spark, data_dir, "documents")
    return repartition_if_small(documents, data_dir, "documents", "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
