"""Tests for license detection by diagonal voting, using a naive name search and edited notices."""

import random
import re

from rollbook.llm.license_templates import TEMPLATES
from rollbook.llm.licenses import scan_licenses
from tests.llm.corpus import (
    ascii_lower,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    make_prose,
)
from tests.support import to_multiset, collect_as_dict

LICENSE_NAMES = {
    "mit": ["mit license"],
    "gpl": ["general public license"],
    "one": ["public"],
}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_finds_every_occurrence_of_license_names(spark):
    rng = random.Random(1)
    parts = ["MIT", "license", "License", "general", "public", "mité", *"  -_\n."]
    texts = [
        rng.choice(["", " "]).join(rng.choices(parts, k=n_parts))
        for n_parts in range(150)
    ]
    result_rows = scan_licenses(make_corpus(spark, texts), LICENSE_NAMES).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        words = words_of(texts[row.doc_id])
        expected = [
            (start, start + len(name.split()) - 1, label, 0, 1.0)
            for label, (name,) in LICENSE_NAMES.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.split()
        ]
        assert (row.n_words, list(map(tuple, row.licenses))) == (
            len(words),
            sorted(expected),
        )


def test_matches_edited_notices_but_not_reordered_or_truncated_ones(spark):
    notice = words_of(TEMPLATES["mit"][-1])
    edited = [
        *notice[:15],
        "and",
        "only",
        *notice[15:30],
        *notice[33:50],
        "x",
        *notice[51:],
    ]
    chunks = [notice[start : start + 3] for start in range(0, len(notice), 3)]
    reordered = [word for chunk in reversed(chunks) for word in chunk]
    bodies = [notice, edited, reordered, notice[:20], notice * 2]
    texts = [
        f"{make_prose(1, 50)} {' '.join(body)} {make_prose(2, 50)}" for body in bodies
    ]
    matches = collect_as_dict(
        scan_licenses(make_corpus(spark, texts)), "doc_id", "licenses"
    )
    assert to_multiset(matches[0]) == to_multiset(
        [(50, 49 + len(notice), "mit", 2, 1.0)]
    )
    assert to_multiset(matches[1]) == to_multiset(
        [(50, 49 + len(edited), "mit", 2, 1 - 4 / len(notice))]
    )
    assert matches[2] == matches[3] == []
    assert [match.first_word for match in matches[4]] == [50, 50 + len(notice)]


def test_returns_one_row_per_edge_case_row(spark):
    result_df = scan_licenses(make_edge_case_corpus(spark)).selectExpr(
        "doc_id", "n_words", "licenses.label"
    )
    expected = [
        (doc_id, len(words_of(text)), ["mit"] * (doc_id == -9))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
