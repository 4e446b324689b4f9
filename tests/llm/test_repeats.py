"""Tests for suffix arrays and exact substring deduplication against brute-force implementations."""

import random
import re
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.repeats import mark_repeats, remove_repeats
from rollbook.llm.suffix_array import suffix_arrays
from rollbook.session import MAX_GROUP_ROWS_CONF, temporary_settings
from tests.llm.corpus import (
    make_corpus,
    make_document,
    perturb_text,
    make_edge_case_corpus,
    make_edge_case_rows,
    make_prose,
    make_documents_df,
    preserves_extra_columns,
)
from tests.support import to_multiset, collect_as_dict

SMALL_TASK_SETTINGS = {
    MAX_GROUP_ROWS_CONF: "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
}


def brute_force_spans(texts, window_size):
    seen, spans = set(), {}
    for doc_id, data in enumerate(text.encode() for text in texts):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                repeat_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", repeat_mask)]
    return spans


def collect_spans(documents_df, window_size):
    spans_by_doc_id = collect_as_dict(
        mark_repeats(documents_df, window_size), "doc_id", "repeats"
    )
    return {
        doc_id: list(map(tuple, spans)) for doc_id, spans in spans_by_doc_id.items()
    }


@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode), max_size=6
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_suffix_arrays_match_sorted_suffixes(segments):
    expected = [
        offset + start
        for segment, offset in zip(
            segments, accumulate(map(len, segments), initial=0), strict=False
        )
        for _, start in sorted(
            (segment[start:], start) for start in range(len(segment))
        )
    ]
    assert (
        suffix_arrays(
            b"".join(segments), np.array(list(map(len, segments)), int)
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "tasks", [{}, SMALL_TASK_SETTINGS], ids=["whole homes", "split homes"]
)
def test_spans_match_brute_force_for_duplicates_shared_passages_and_periodic_text(
    spark, tasks
):
    base_text = make_prose(0, 500, "cc")
    passage = make_prose(1, 40)
    texts = [perturb_text(base_text, seed % 120, seed % 6) for seed in range(150)]
    texts += [
        make_prose(seed, 30) + passage[seed % 7 :] + make_prose(seed % 9, 30)
        for seed in range(2, 200)
    ]
    texts += ["ab" * 3_000, "ba" * 60, "z" * 100, "y" * 101]
    texts += [passage[:99], passage[:100], passage * 3]
    random.Random(0).shuffle(texts)
    with temporary_settings(spark, tasks):
        assert collect_spans(make_corpus(spark, texts), 100) == brute_force_spans(
            texts, 100
        )


@pytest.mark.parametrize("window", [1, 14])
def test_spans_match_brute_force_for_short_windows_on_random_text(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("a\n", k=rng.randrange(300))) for _ in range(60)]
    assert collect_spans(make_corpus(spark, texts), window) == brute_force_spans(
        texts, window
    )


def test_repeat_removal_respects_document_and_utf8_character_boundaries(spark):
    passage = make_prose(1, 30)[:120]
    texts = [passage[:60], passage[60:], f"é{passage}é", f"<ĩ{passage}è>"]
    cleaned_texts = collect_as_dict(
        remove_repeats(make_corpus(spark, texts)), "doc_id", "text"
    )
    assert cleaned_texts == dict(enumerate([*texts[:3], "<>"]))


def test_null_doc_id_sorts_last(spark):
    text = make_prose(1, 40)
    cleaned_df = remove_repeats(
        make_documents_df(
            spark, [make_document(None, text), make_document(2**62, text)]
        )
    )
    assert collect_as_dict(cleaned_df, "doc_id", "text") == {None: "", 2**62: text}


def test_duplicate_rows_count_as_one_document_when_processed_separately(spark):
    rows = [make_document(1, make_prose(1, 40))] * 100 + [
        make_document(2, make_prose(1, 40))
    ]
    with temporary_settings(spark, SMALL_TASK_SETTINGS):
        row_counts = to_multiset(
            remove_repeats(make_documents_df(spark, rows)), "doc_id", "text"
        )
    assert row_counts == {(1, make_prose(1, 40)): 100, (2, ""): 1}


def test_removes_only_intra_document_repeats_from_edge_case_rows(spark):
    cleaned_df = remove_repeats(make_edge_case_corpus(spark))
    expected = [
        (doc_id, "x" if doc_id == 5 else text)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert to_multiset(cleaned_df, "doc_id", "text") == to_multiset(expected)
    assert preserves_extra_columns(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert mark_repeats(make_corpus(spark, [])).isEmpty()
