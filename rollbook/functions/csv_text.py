"""Parse and format CSV stored in string columns.

Each file is handled as a single value because its checksum covers all of its bytes. Spark's CSV
reader only reads paths and rewrites line breaks inside quotes; these expressions preserve every
character. Quoting can only begin at the start of a field, a doubled quote inside it is an escaped
quote, an unclosed quote extends to the end of the input, and a backslash is a literal character.

All regex quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rules import ColumnOrName, with_columns_evaluated_once
from rollbook.functions.text import as_text, matches

BYTE_ORDER_MARK = "\ufeff"
LINE_END = "\r\n"

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?:\A{BYTE_ORDER_MARK})?+(?=[^\r\n])({_FIELD}(?:,{_FIELD})*+)"
_COMMA_AND_FIELD = rf',(?:"({_QUOTED_CONTENT})"?+)?+([^,]*+)'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_REGULAR_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
# Spark's CSV parser treats these characters as start-of-input or end-of-input markers.
_PARSER_SPECIAL_CHARS = (BYTE_ORDER_MARK, "\0", "\uffff")


def split_csv_records(text: ColumnOrName) -> Column:
    """Split CSV text into raw records, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def extract_csv_header(text: ColumnOrName) -> Column:
    """Return the first raw record of the CSV text, or an empty string if there is none."""
    return F.regexp_extract(text, _RECORD, 1)


def parse_csv_fields(record: ColumnOrName) -> Column:
    """Parse a CSV record into an array of unquoted field values."""
    prefixed_record = F.concat(F.lit(","), record)
    pattern = F.lit(_COMMA_AND_FIELD)
    return F.zip_with(
        F.regexp_extract_all(prefixed_record, pattern, 1),
        F.regexp_extract_all(prefixed_record, pattern, 2),
        lambda quoted, unquoted: F.concat(
            F.replace(quoted, F.lit('""'), F.lit('"')), unquoted
        ),
    )


def with_parsed_fields(
    df: DataFrame, record: str, field_names: Sequence[str], usual_counts: Sequence[int]
) -> DataFrame:
    """Replace the ``record`` column with its leading fields, named by ``field_names``.

    Missing and empty fields become null. Spark's parser is much faster than ``parse_csv_fields``
    but unreliable with unescaped quotes, so it is only used for records with well-formed quoting
    and a field count in ``usual_counts``.
    """

    def pad_if_well_formed(field_count: int) -> Column:
        pattern = rf"\A{_REGULAR_FIELD}(?:,{_REGULAR_FIELD}){{{field_count - 1}}}+\z"
        return F.when(
            matches(record, pattern),
            F.concat(record, F.lit("," * (len(field_names) - field_count))),
        )

    has_special_char = reduce(
        or_, (F.contains(record, F.lit(char)) for char in _PARSER_SPECIAL_CHARS)
    )
    well_formed_record = F.when(
        ~has_special_char, F.coalesce(*map(pad_if_well_formed, usual_counts))
    )
    schema = ", ".join(f"{name} string" for name in field_names)
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, _regular=well_formed_record),
        _quick=F.from_csv("_regular", schema, {"escape": '"'}),
        _exact=F.when(F.isnull("_regular"), parse_csv_fields(record)),
    )
    field_exprs = (
        f"nullif(coalesce(_quick.{name}, get(_exact, {index})), '') AS {name}"
        for index, name in enumerate(field_names)
    )
    return parsed_df.selectExpr(
        *(column for column in df.columns if column != record), *field_exprs
    )


def pad_or_truncate_fields(record: ColumnOrName, field_count: int) -> Column:
    """Pad or truncate a raw record to ``field_count`` fields so that more can be appended."""
    pattern = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD}){{{field_count - 1}}}"

    def extract_leading_fields(suffix: str) -> Column:
        return F.regexp_substr(
            F.concat(record, F.lit(suffix + "," * field_count)), F.lit(pattern)
        )

    return F.coalesce(extract_leading_fields(""), extract_leading_fields('"'))


def format_csv_line(*values: ColumnOrName) -> Column:
    """Format a CRLF-terminated CSV record with minimal quoting. Nulls become empty fields."""
    return F.concat(F.concat_ws(",", *map(_quote_if_needed, values)), F.lit(LINE_END))


def format_header_line(
    field_names: Sequence[str], byte_order_mark: bool = False
) -> str:
    """Format a CSV header line from ``field_names``, which must not need quoting."""
    return (
        (BYTE_ORDER_MARK if byte_order_mark else "") + ",".join(field_names) + LINE_END
    )


def _quote_if_needed(value: ColumnOrName) -> Column:
    text, quote = as_text(value), F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(matches(text, r'[",\r\n]'), quoted).otherwise(text)
