r"""Validation, normalization and matching for names and other free text.

In Java regexes, ``\p{Alpha}`` and ``\p{Alnum}`` are ASCII-only and match several times faster
than the equivalent character ranges.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.rules import ColumnOrName, first_match


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the Java regular expression matches anywhere in the text."""
    return F.rlike(text, F.lit(pattern))


def as_text(value: ColumnOrName) -> Column:
    """Convert a value to a string, treating null as an empty string."""
    return F.concat_ws("", value)


def invalid_name_reason(name: ColumnOrName) -> Column:
    """Return the reason code for an invalid enterprise name, or null if the name is valid."""
    return first_match(
        {
            "NULL_NAME": F.isnull(name),
            "BLANK": F.trim(name) == "",
            "NO_LETTER": ~_has_letter(name),
            "LINE_FEED": _has_line_feed(name),
        }
    )


def is_valid_name(name: ColumnOrName) -> Column:
    """Return whether a name passes the checks in ``invalid_name_reason``. Never returns null."""
    return F.isnotnull(name) & _has_letter(name) & ~_has_line_feed(name)


def _has_letter(name: ColumnOrName) -> Column:
    return matches(name, r"\p{Alpha}")


def _has_line_feed(name: ColumnOrName) -> Column:
    return F.contains(name, F.lit("\n"))


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Keep only ASCII letters and digits, and uppercase the result."""
    return ascii_upper(F.regexp_replace(text, r"\P{Alnum}++", ""))


def contains_pattern(text: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Return whether the text contains the pattern, where ``%`` and ``_`` are wildcards.

    Backslashes are literal and neither argument is normalized. Each ``%``-delimited segment is
    matched atomically at its first occurrence; ``LIKE`` would backtrack, which takes exponential
    time for a pattern such as ``a%a%a%b``.
    """
    escaped_pattern = F.regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = F.split(F.replace(escaped_pattern, F.lit("_"), F.lit(".")), "%")
    regex = F.concat(
        F.lit(r"(?s)\A(?>.*?"), F.array_join(segments, ")(?>.*?"), F.lit(")")
    )
    contains_first_literal = F.contains(text, F.regexp_extract(pattern, "[^%_]+", 0))
    return contains_first_literal & (~matches(pattern, "[%_]") | F.rlike(text, regex))


def industry_label(code: ColumnOrName, description: ColumnOrName) -> Column:
    """Return ``code — description``, or just the code if there is no description."""
    return F.concat_ws(" — ", code, F.nullif(description, F.lit("")))
