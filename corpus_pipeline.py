"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import bpe, mixing, near_duplicates, queries, repeats, toxicity
from rollbook.sources.scratch import write_scratch_table, scoped_scratch_tables


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``.

    All rows are kept if there are no labels.
    """
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the smallest id.

    Duplicate rows are collapsed into one. Null and empty texts never count as duplicates.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 100 bytes or more. No rows are dropped."""
    return _with_char_count(repeats.remove_repeats(docs, min_bytes=100))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match cyclic source weights of 1, 2, 3. Texts with no words are dropped."""
    return _with_char_count(
        mixing.mix_documents(docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and their digests for every row, including duplicate rows."""
    tokenizer_file = queries.word_tokenizer_file()
    tokens = bpe.round_trip_summary("token_ids", tokenizer_file, keep_ids=True).alias(
        "tokens"
    )
    encoded_df = bpe.encode(docs, tokenizer_file).select("doc_id", "source", tokens)
    return encoded_df.select("doc_id", "tokens.*", "source")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicate_documents),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, final_stage = (stage for _, stage in STAGES)
    with scoped_scratch_tables(spark) as materialize:
        for stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_scratch_table(final_stage(spark, docs, sf_dir))


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
