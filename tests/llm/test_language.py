"""Tests for compression-based language identification on held-out texts."""

import pytest

from rollbook.llm.language import fit_dictionaries, identify_language
from tests.llm.corpus import (
    SYLLABLES,
    make_corpus,
    make_document,
    make_edge_case_corpus,
    make_prose,
    make_documents_df,
    preserves_extra_columns,
)
from tests.support import to_multiset, collect_as_dict


def make_examples(spark, seeds):
    languages = [list(SYLLABLES)[seed % 3] for seed in seeds]
    pairs = zip(seeds, languages, strict=True)
    return make_documents_df(
        spark,
        [
            make_document(seed, make_prose(seed, 10 + seed % 700, lang), lang)
            for seed, lang in pairs
        ],
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(make_examples(spark, range(300)), excerpts_per_language=50)


def test_identifies_language_of_held_out_texts(spark, dictionaries):
    result_df = identify_language(make_examples(spark, range(600, 900)), dictionaries)
    assert (
        result_df.filter("language = lang AND confidence BETWEEN 0.5 AND 1").count()
        == 300
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning_and_duplicates(
    spark, dictionaries
):
    duplicated_df = make_examples(spark, [*range(300), *range(300)]).repartition(7)
    assert fit_dictionaries(duplicated_df, excerpts_per_language=50) == dictionaries
    assert max(len(content.decode()) for content in dictionaries.values()) <= 50 * 257


def test_prediction_uses_full_text(spark, dictionaries):
    text = make_prose(1, 2_000, "aa") + make_prose(2, 20_000, "cc")
    assert (
        identify_language(make_corpus(spark, [text]), dictionaries).first().language
        == "cc"
    )


def test_tie_selects_first_dictionary_and_is_undetermined(spark, dictionaries):
    identical_dictionaries = {"y": dictionaries["aa"], "x": dictionaries["aa"]}
    result_df = identify_language(
        make_corpus(spark, [make_prose(1, 50)]), identical_dictionaries
    )
    prediction = result_df.select(
        "best_language", "language", "margin", "confidence"
    ).first()
    assert prediction == ("y", "und", 0, 0.5)


def test_edge_case_rows_without_letters_are_undetermined(spark):
    result_df = identify_language(
        make_edge_case_corpus(spark), fit_dictionaries(make_edge_case_corpus(spark))
    )
    best_languages = collect_as_dict(result_df, "doc_id", "best_language")
    assert {doc_id for doc_id in best_languages if best_languages[doc_id] == "und"} == {
        1,
        2,
        3,
    }
    assert set(best_languages.values()) == {"aa", "bb", "und"}
    assert preserves_extra_columns(result_df)


def test_all_rows_are_undetermined_without_dictionaries(spark):
    assert fit_dictionaries(make_corpus(spark, [])) == {}
    assert identify_language(make_corpus(spark, []), {}).isEmpty()
    result_df = identify_language(make_corpus(spark, ["word", "12 %"]), {})
    assert to_multiset(result_df, "best_language", "confidence") == to_multiset(
        [("und", 0)] * 2
    )
