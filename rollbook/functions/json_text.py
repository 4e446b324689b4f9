"""Strict parsing of JSON stored in string columns.

``from_json`` stops after the first value and ignores trailing content, so it can accept partially
written or concatenated documents. To reject these, each document is wrapped in an array with a
sentinel as the second element. The sentinel is only reached if the text is exactly one JSON value.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.rules import ColumnOrName, bind
from rollbook.functions.text import matches

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "rollbook_end_of_document"
_NUMBER_MARKER = "rollbook_number_as_written:"
_NUMBER = r"-?\d[-+.\deE]*+"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_PLAIN_STRING = r'"[ !#-\[\]-\uffff]*+(?:\\["\\/bfnrt][ !#-\[\]-\uffff]*+)*+"'
_PLAIN_MEMBER = rf"{_PLAIN_STRING}: ?+{_PLAIN_STRING}"
_PLAIN_OBJECT = rf"\{{{_PLAIN_MEMBER}(?:, ?+{_PLAIN_MEMBER})*+\}}"
_PLAIN_LIST = rf"\A\[{_PLAIN_OBJECT}(?:, ?+{_PLAIN_OBJECT})*+\]\z"


def valid_json(text: ColumnOrName) -> Column:
    """Return the text unchanged if it is exactly one valid JSON value, otherwise null.

    The common case, an array of flat objects, uses a regex fast path that is cheaper than parsing.
    """
    values = F.from_json(
        _wrap_with_sentinel(text, f'"{_END_SENTINEL}"'),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = matches(text, _PLAIN_LIST) | (
        F.array_position(values, _END_SENTINEL) == 2
    )
    return F.when(is_valid, F.concat(text))


def parse_json_object(text: ColumnOrName, members: Mapping[str, str]) -> Column:
    """Parse a JSON object into a struct, returning null for any other input.

    ``members`` maps field names to Spark types. A member read as ``variant`` keeps its JSON type
    for use with ``variant_to_string`` and ``variant_to_integer``.
    """
    schema = f"array<{_struct_type({**members, _END_SENTINEL: 'boolean'})}>"
    documents = F.from_json(
        _wrap_with_sentinel(text, f'{{"{_END_SENTINEL}": true}}'),
        schema,
        _STRICT_JSON_OPTIONS,
    )
    return bind(
        documents,
        lambda parsed: F.when(F.get(parsed, 1)[_END_SENTINEL], F.get(parsed, 0)),
    )


def variant_to_string(member: ColumnOrName) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null.

    The cast to binary acts as the type check, since no other JSON type supports it.
    """
    return F.try_variant_get(member, "$", "binary").cast("string")


def variant_to_integer(member: ColumnOrName, integer_type: str = "bigint") -> Column:
    """Return a variant's value if it is a JSON integer that fits ``integer_type``, otherwise null."""
    is_integer = F.schema_of_variant(member) == "BIGINT"
    return F.when(is_integer, F.try_variant_get(member, "$", integer_type))


def parse_json_items(
    text: ColumnOrName, members: Sequence[str], under: str | None = None
) -> Column:
    """Parse the array elements or object values of valid JSON into structs of string fields.

    Strings are unchanged, numbers keep their original formatting and other values become compact
    JSON. Non-object items become null. ``under`` names the top-level key that holds the items.
    """
    item_schema = _struct_type(dict.fromkeys(members, "string"))
    key_pattern = rf'"({"|".join(map(re.escape, members))})"\s*+:\s*+'

    def parse(source: Column, container_schema: str) -> Column:
        if under is None:
            return F.from_json(source, container_schema)
        return F.from_json(source, _struct_type({under: container_schema}))[under]

    def extract_values(source: Column) -> Column:
        elements = parse(source, "array<string>")
        return F.coalesce(elements, F.map_values(parse(source, "map<string, string>")))

    def parse_item(marked_value: Column, blanked_value: Column) -> Column:
        parsed_item = bind(
            F.from_json(marked_value, item_schema), partial(_unmark_numbers, members)
        )
        return F.when(F.startswith(blanked_value, F.lit("{")), parsed_item)

    # Quote numbers so that the parser does not reformat them (e.g. 1.50 as 1.5).
    quoted_json = F.regexp_replace(text, f"{key_pattern}({_NUMBER})", '"$1":"$2"')
    is_flat = ~matches(text, key_pattern + r"[\[{]")
    if under is None:
        # Spark would parse a top-level object as a single-element array.
        is_flat &= matches(text, r"\A\s*+\[")
    return F.coalesce(
        F.when(is_flat, parse(quoted_json, f"array<{item_schema}>")),
        F.zip_with(
            extract_values(_mark_numbers(text)),
            extract_values(_blank_string_values(text)),
            parse_item,
        ),
    )


def _wrap_with_sentinel(text: ColumnOrName, sentinel: str) -> Column:
    return F.concat(F.lit("["), text, F.lit(f",{sentinel}]"))


def _struct_type(members: Mapping[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in members.items())
        + ">"
    )


def _mark_numbers(text: ColumnOrName) -> Column:
    """Convert every number, at any depth, to a marked string that ``_unmark_numbers`` restores."""
    next_number_pattern = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)({_NUMBER})'
    return F.regexp_replace(text, next_number_pattern, f'$1"{_NUMBER_MARKER}$2"')


def _unmark_numbers(members: Sequence[str], item: Column) -> Column:
    marked_number_pattern = f'"?{_NUMBER_MARKER}({_NUMBER})"?'
    return F.struct(
        *(
            F.regexp_replace(item[name], marked_number_pattern, "$1").alias(name)
            for name in members
        )
    )


def _blank_string_values(text: ColumnOrName) -> Column:
    """Blank out every string value so that any value starting with a brace must be an object."""
    return F.regexp_replace(
        text, rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}"', "$1$2$2"
    )
