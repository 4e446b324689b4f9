"""Tests for the factorization machine toxicity classifier on held-out documents."""

import random

import pytest

from rollbook.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from rollbook.llm.training import labelled_sample
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    make_prose,
    preserves_extra_columns,
)
from tests.support import to_multiset, make_df, collect_as_dict


def make_text_with_words(seed, *extra_words):
    words = [*make_prose(seed, 12).split(), *extra_words]
    random.Random(seed).shuffle(words)
    return " ".join(words)


def held_out_accuracy(spark, examples, **fit_options):
    documents_df = make_corpus(spark, [text for text, _ in examples])
    n_train = len(examples) * 3 // 4
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1, examples[doc_id][1]) for doc_id in range(n_train)],
    )
    scored_df = score_toxicity(
        documents_df, fit_toxicity(documents_df, labels_df, **fit_options)
    )
    scores = collect_as_dict(scored_df, "doc_id", "toxicity")
    is_correct = [
        (scores[doc_id] >= 0.5) == examples[doc_id][1]
        for doc_id in range(n_train, len(examples))
    ]
    return sum(is_correct) / len(is_correct)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_text_with_words(doc_id, *["grumpwit"] * (doc_id % 5 == 0))
        for doc_id in range(200)
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(200)],
    )
    return fit_toxicity(make_corpus(spark, texts), labels_df)


def test_learns_pairwise_interactions_that_a_linear_model_cannot(spark):
    group_terms = ["zorbs", "quills"]
    insult_terms = ["soggy", "dusty"]
    examples = [
        (
            make_text_with_words(i, group_terms[i % 2], insult_terms[i // 2 % 2]),
            int(i % 2 == i // 2 % 2),
        )
        for i in range(600)
    ]
    assert held_out_accuracy(spark, examples) > 0.95
    assert held_out_accuracy(spark, examples, n_factors=0) < 0.65


def test_detects_toxic_term_in_long_text_regardless_of_case_or_inflection(spark, model):
    filler = make_prose(1, 30_000, "bb")
    documents_df = make_corpus(
        spark, [filler, f"{filler} GRUMPWIT!", "what grumpwits", None]
    )
    assert to_multiset(drop_toxic(documents_df, model, 0.3), "doc_id") == to_multiset(
        [(0,), (3,)]
    )


def test_detects_toxic_term_obfuscated_by_punctuation_or_unicode_variants(spark, model):
    full_width = "".join(chr(ord(letter) + 0xFEE0) for letter in "grumpwit")
    obfuscated_texts = [
        "“grumpwit”",
        "¡Grumpwit!",
        "you—grumpwit",
        "a\u00a0grumpwit",
        "😀grumpwit",
        "gr\u200bump\u00adwit",
        full_width,
    ]
    documents_df = make_corpus(spark, [*obfuscated_texts, "“kalo” — «mira» 😀"])
    assert to_multiset(drop_toxic(documents_df, model, 0.3), "doc_id") == to_multiset(
        [(len(obfuscated_texts),)]
    )


@pytest.mark.parametrize(
    ("rude", "polite"), [("snarf", "snarl"), ("blorgum", "blorgun")]
)
def test_distinguishes_unseen_word_forms_by_last_letter_of_stem(spark, rude, polite):
    examples = [
        (
            make_text_with_words(
                i, f"{polite if i % 3 else rude}{chr(97 + i % 23)}{i}"
            ),
            int(i % 3 == 0),
        )
        for i in range(80)
    ]
    assert held_out_accuracy(spark, examples) == 1


def test_scores_all_edge_case_rows(spark, model):
    scored_df = score_toxicity(make_edge_case_corpus(spark), model)
    scores = collect_as_dict(scored_df, "doc_id", "toxicity")
    assert scored_df.filter("toxicity BETWEEN 0 AND 1").count() == len(
        make_edge_case_rows()
    )
    assert scores[1] == scores[2] < 0.3
    assert preserves_extra_columns(scored_df)


def test_model_fitted_on_empty_input_predicts_non_toxic(spark):
    model = fit_toxicity(make_corpus(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert score_toxicity(make_corpus(spark, []), model).isEmpty()
    assert score_toxicity(
        make_corpus(spark, ["grumpwit"]), model
    ).first().toxicity == pytest.approx(0.1)


def test_sample_is_bounded_and_handles_conflicting_null_and_unmatched_labels(spark):
    labels = [
        (6, 1, 0),
        (6, 1, 1),
        (2, 1, None),
        (None, 1, 1),
        (99, 1, 1),
        (1, 1, 0),
        (3, 1, 0),
    ]
    labels = make_df(spark, LABELS_SCHEMA, labels)
    documents_df = make_edge_case_corpus(spark)
    assert to_multiset(
        labelled_sample(documents_df, labels, "toxic", 9), "label"
    ) == to_multiset([(1,), (0,), (0,)])
    assert labelled_sample(documents_df, labels, "toxic", 2).count() == 2
    assert fit_toxicity(documents_df, labels).bias < 0
