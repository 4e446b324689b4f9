"""Safe casts for source strings: unparseable values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.rules import ColumnOrName
from rollbook.functions.text import matches

_PLAIN_INTEGER = r"\A\d{1,9}(?:\.0)?\z"
_DECIMAL_TEXT = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DAY_MONTH_YEAR = r"\A *+(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) *+\z"

PINCODE_WIDTH = 6


def try_parse_int(text: ColumnOrName) -> Column:
    """Parse a string such as ``35``, ``35.6`` or ``3.5e1`` as an int, rounding half away from zero.

    Rounding uses exact decimal arithmetic. The cast to double only guards against extreme
    exponents, which would make decimal rescaling hang.
    """
    trimmed = F.trim(text)
    magnitude = F.abs(trimmed.try_cast("double"))
    rounded = trimmed.try_cast("decimal(11, 0)").try_cast("int")
    return F.when(
        matches(text, _PLAIN_INTEGER), F.substring_index(text, ".", 1).cast("int")
    ).when(
        matches(text, _DECIMAL_TEXT),
        F.when(magnitude < 0.1, 0).when(magnitude < 1e10, rounded),
    )


def try_parse_pincode(text: ColumnOrName) -> Column:
    """Convert a numeric postal code (``744105.0``) to a zero-padded, six-character string."""
    return F.lpad(try_parse_int(text).cast("string"), PINCODE_WIDTH, "0")


def try_parse_dmy_date(text: ColumnOrName) -> Column:
    """Parse a ``D/M/YYYY`` string as a date, returning null for other formats or invalid dates."""
    iso_date = F.regexp_replace(text, _DAY_MONTH_YEAR, "$3-$2-$1")
    return F.when(matches(text, _DAY_MONTH_YEAR), iso_date.try_cast("date"))
