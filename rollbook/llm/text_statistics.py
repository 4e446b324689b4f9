"""Language-agnostic counts and ratios that describe the structure of a text."""

from __future__ import annotations

import numpy as np

from rollbook.llm.arrays import (
    distinct,
    is_duplicated,
    offsets_to_segment_ids,
    segment_sums,
)
from rollbook.llm.texts import (
    NOT_SPACE,
    TextBuffer,
    WordSpans,
    byte_class,
    ngram_hashes,
)

Statistics = dict[str, np.ndarray]

_REPEAT_NGRAM_SIZE = 5
# Characters are counted by their UTF-8 leading byte.
_CHARACTER_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_letters": byte_class(rb"[A-Za-z\xC3-\xE1\xE3-\xED]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_exclamations": byte_class(rb"!"),
}
_SENTENCE_TERMINATORS = tuple(mark.encode() for mark in '.!?"”。！？।')


def compute_text_statistics(texts: TextBuffer) -> Statistics:
    """Return one array of per-text values for each statistic. Words are split on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by 5-grams that occur more than once in the text, including the first occurrence.
    """
    words = WordSpans(texts, NOT_SPACE)
    hashes = words.hashes()
    remaining = words.remaining()
    n_lines, n_dup_lines, n_sentence_lines = np.array(
        [_count_line_statistics(text) for text in texts.items]
    ).T
    counts = {
        name: texts.count(char_class) for name, char_class in _CHARACTER_CLASSES.items()
    }
    counts |= {"n_words": words.counts, "n_dup_lines": n_dup_lines}
    counts["n_repeat_words"] = segment_sums(
        _repeated_ngram_mask(words, hashes, remaining), words.offsets
    )
    n_consecutive_repeats = segment_sums(
        (hashes == np.roll(hashes, -1)) & (remaining > 1), words.offsets
    )
    n_distinct = np.diff(distinct(hashes, words.offsets)[1])

    per_word, per_char, per_line = (
        1 / np.maximum(total, 1)
        for total in (words.counts, counts["word_chars"], n_lines)
    )
    return counts | {
        "word_length": counts["word_chars"] * per_word,
        "line_length": words.counts * per_line,
        "symbols_per_word": counts["n_symbols"] * per_word,
        "exclamations_per_word": counts["n_exclamations"] * per_word,
        "repeat_share": counts["n_repeat_words"] * per_word,
        "stutter_share": n_consecutive_repeats * per_word,
        "distinct_share": n_distinct * per_word,
        "letter_share": counts["n_letters"] * per_char,
        "capital_share": counts["n_capitals"] * per_char,
        "digit_share": counts["n_digits"] * per_char,
        "dup_line_share": n_dup_lines * per_line,
        "sentence_line_share": n_sentence_lines * per_line,
    }


def _count_line_statistics(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n_sentence_lines = sum(
        line.rstrip().endswith(_SENTENCE_TERMINATORS) for line in lines
    )
    return len(lines), len(lines) - len(set(lines)), n_sentence_lines


def _repeated_ngram_mask(
    words: WordSpans, hashes: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(remaining >= _REPEAT_NGRAM_SIZE)
    ngram_keys = ngram_hashes(
        hashes, remaining, _REPEAT_NGRAM_SIZE
    ) + offsets_to_segment_ids(words.offsets).view(np.uint64)
    starts = starts[is_duplicated(ngram_keys[starts])]
    mask = np.zeros(len(hashes), bool)
    for shift in range(_REPEAT_NGRAM_SIZE):
        mask[starts + shift] = True
    return mask
