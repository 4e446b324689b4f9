"""Tests for the built-in queries on sample tables and the corpus pipeline on synthetic data."""

import hashlib
import os
import re
import struct

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm import queries
from rollbook.sources.scratch import write_scratch_table
from tests.llm import test_licenses, test_near_duplicates, test_quality, test_repeats
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    make_document,
    perturb_text,
    make_edge_case_corpus,
    make_prose,
    preserves_extra_columns,
    split_words,
)
from tests.support import make_arrow_table, to_multiset, collect_as_dict


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(tiny_tables):
    return (
        pq.read_table(f"{tiny_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def compute_agreement_rate(result_df, data_dir, table_name, condition):
    joined_df = result_df.join(
        queries.read_corpus_table(result_df.sparkSession, data_dir, table_name),
        "doc_id",
    )
    return joined_df.selectExpr(f"avg(int({condition}))").first()[0]


def test_classifier_predictions_match_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    toxicity_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    language_df = queries.language_predictions(spark, data_dir).where("held_out")
    quality_df = queries.weak_label_quality(spark, data_dir)
    assert (
        compute_agreement_rate(toxicity_df, data_dir, "labels", "predicted = toxic")
        > 0.98
    )
    assert (
        compute_agreement_rate(language_df, data_dir, "documents", "lang_pred = lang")
        > 0.97
    )
    assert (
        compute_agreement_rate(quality_df, data_dir, "labels", "predicted = quality")
        > 0.98
    )


def test_license_scan_counts_mit_apache_and_gpl_mentions(spark, tiny_tables, texts):
    label_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    result_rows = queries.license_scan(spark, tiny_tables).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        words = test_licenses.words_of(texts[row.doc_id])
        ngrams = [
            (start, " ".join(words[start : start + n]))
            for n in (2, 3)
            for start in range(len(words))
        ]
        matches = {
            start: label_by_name[ngram]
            for start, ngram in ngrams
            if ngram in label_by_name
        }
        bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= {*row.labels.split(",")}


def test_repeated_passages_match_brute_force(spark, tiny_tables, texts):
    expected = []
    for doc_id, spans in test_repeats.brute_force_spans(texts, 100).items():
        cleaned_bytes = bytearray(data := texts[doc_id].encode())
        for start, stop in reversed(spans):
            del cleaned_bytes[start:stop]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(cleaned_bytes),
                len(spans),
                sha256(cleaned_bytes),
            )
        )
    assert to_multiset(queries.repeated_passages(spark, tiny_tables)) == to_multiset(
        expected
    )


def test_nearest_vectors_match_reference_sql(spark, tiny_tables):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW embeddings AS FROM '{tiny_tables}/embeddings.parquet'")
    expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert to_multiset(queries.nearest_vectors(spark, tiny_tables)) == to_multiset(
        expected
    )


def test_source_mix_allocates_full_word_budget_without_python_udfs(
    spark, tiny_tables, texts, capsys
):
    plan_df = queries.source_mix(spark, tiny_tables)
    plan_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    allocated_words, n_sources = plan_df.selectExpr(
        "sum(taken)", "count(DISTINCT source)"
    ).first()
    assert allocated_words == pytest.approx(
        sum(len(split_words(text)) for text in texts), abs=n_sources / 2
    )


def test_token_digests_match_tokenizers_library(spark, tiny_tables, texts):
    tokenizer = Tokenizer.from_file(queries.word_tokenizer_file())
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
                sha256(decoded),
            )
        )
    assert to_multiset(queries.bpe_round_trip(spark, tiny_tables)) == to_multiset(
        expected
    )


def test_near_duplicate_groups_match_brute_force(spark, tiny_tables, texts):
    result_df = queries.near_duplicate_groups(spark, tiny_tables)
    assert to_multiset(result_df) == test_near_duplicates.brute_force_clusters(
        texts, 3, 85
    )


def test_quality_statistics_match_python_reference(spark, tiny_tables, texts):
    result_df = queries.quality_verdicts(spark, tiny_tables).drop(
        "kept", "quality_score"
    )
    assert to_multiset(result_df) == to_multiset(
        [(doc_id, *test_quality.counts(text)) for doc_id, text in enumerate(texts)]
    )


def write_corpus(data_dir, document_rows, label_rows):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, document_rows),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, label_rows), data_dir / "labels.parquet"
    )
    return str(data_dir)


def iter_stage_results(spark, documents_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        documents_df = write_scratch_table(stage(spark, documents_df, data_dir))
        yield documents_df


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    passage = make_prose(999, 60, "bb")
    texts = {
        doc_id: make_prose(doc_id, 150) + " grumpwit" * (doc_id % 4 == 0)
        for doc_id in range(100)
    }
    texts |= {100: texts[1], 101: perturb_text(texts[2], 0, 1)}
    texts |= {102: f"A{passage}", 103: make_prose(103, 99) + passage}
    rows = [
        make_document(doc_id, text, source=f"s{doc_id % 3}")
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, rows, [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(80)]
    )
    documents_df = queries.read_corpus_table(spark, data_dir, "documents")
    non_toxic_df, deduplicated_df, cleaned_df, mixed_df, encoded_df = (
        iter_stage_results(spark, documents_df, data_dir)
    )

    expected = {
        doc_id: text for doc_id, text in texts.items() if "grumpwit" not in text
    }
    assert collect_as_dict(non_toxic_df, "doc_id", "text") == expected
    del expected[100], expected[101]
    assert collect_as_dict(deduplicated_df, "doc_id", "text") == expected
    assert collect_as_dict(cleaned_df, "doc_id", "text") == expected | {
        103: make_prose(103, 99)
    }
    word_counts = [
        sum(
            len(split_words(row.text))
            for row in mixed_df.where(f"source = 's{source_index}'").collect()
        )
        for source_index in range(3)
    ]
    assert word_counts == pytest.approx(
        [sum(word_counts) * weight / 6 for weight in (1, 2, 3)], abs=1
    )
    assert cleaned_df.union(mixed_df).where("n_chars <> length(text)").isEmpty()
    assert to_multiset(encoded_df, "doc_id") == to_multiset(mixed_df, "doc_id")
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(encoded_df)


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path):
    documents_df = make_edge_case_corpus(spark)
    *intermediate_dfs, encoded_df = iter_stage_results(
        spark, documents_df, write_corpus(tmp_path, [], [])
    )
    assert all(
        df.dtypes == documents_df.dtypes and preserves_extra_columns(df)
        for df in intermediate_dfs
    )
    assert encoded_df.count() == intermediate_dfs[-1].count() > 0


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
