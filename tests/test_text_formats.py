"""Test JSON and CSV expressions against Python's parsers. Malformed inputs are synthetic."""

import csv
import io
import json
import random

from pyspark.sql import functions as F

from rollbook.functions import csv_text, json_text
from tests.support import (
    to_multiset,
    evaluate_column_function,
    make_df,
    to_tuples,
    read_csv,
)


def make_random_texts(fragments, count, max_fragments):
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def parse_strict_json(text):
    """Return the parsed value in a single-element list, or an empty list for invalid JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return []


STRING_FRAGMENTS = ['"', "\\", "n", "u00e9", "x", "\n", "é", "😀", '": "', '", "']
JSON_TEXTS = [
    *make_random_texts(
        ["{", "}", "[", "]", ",", ":", '"a"', '"a":', "1", "null", " ", "{}"], 4000, 7
    ),
    *[
        '{"a": 1} x',
        "{}{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1, "a": 2}',
        "[1,]",
    ],
    *[
        '{"a": "x\ty"}',
        '"\\x"',
        "\ufeff{}",
        "\r\n{}\t",
        "\f{}",
        "{},{}]",
        "+1",
        "1.",
        "-0",
        "/**/1",
    ],
    *['{"a": {"b": 1, "b": 2}}', '{"a": 1e999}', "[" * 200 + "]" * 200],
    *(
        f'[{{"a": "b"}}, {{"c":"{text}"}}]'
        for text in make_random_texts(STRING_FRAGMENTS, 2000, 4)
    ),
]


def test_json_validation_matches_strict_parser(spark):
    actual = evaluate_column_function(spark, json_text.valid_json, JSON_TEXTS)
    assert actual == [text if parse_strict_json(text) else None for text in JSON_TEXTS]


def test_parse_json_object_accepts_only_objects(spark):
    object_flags = evaluate_column_function(
        spark,
        lambda text: F.isnotnull(json_text.parse_json_object(text, {"a": "variant"})),
        JSON_TEXTS,
    )
    accepted_texts = {
        text
        for text, is_object in zip(JSON_TEXTS, object_flags, strict=True)
        if is_object
    }
    assert accepted_texts == {
        text
        for text in JSON_TEXTS
        for value in parse_strict_json(text)
        if isinstance(value, dict)
    }


def test_variant_conversion_requires_matching_type(spark):
    cases = {
        '"7"': ("7", None),
        '""': ("", None),
        "7": (None, 7),
        "-0": (None, 0),
        str(2**63 - 1): (None, 2**63 - 1),
        **dict.fromkeys(
            [str(2**63), "7.0", "7e0", "true", "null", "[7]", "{}"], (None, None)
        ),
    }

    def extract_string_and_integer(text):
        variant = json_text.parse_json_object(text, {"a": "variant"})["a"]
        return F.struct(
            json_text.variant_to_string(variant), json_text.variant_to_integer(variant)
        )

    actual = evaluate_column_function(
        spark,
        extract_string_and_integer,
        [f'{{"A": 1, "a": {value}}}' for value in cases],
    )
    assert to_tuples(actual) == tuple(cases.values())


def test_parse_json_items_preserves_source_literals(spark):
    def extract_values(items):
        return [item.a if item else "-" for item in items]

    cases = {
        '[{"a": 1.50}, {"a" : 1e3}, {"a": -0}, {"a": 12345678.0}]': [
            "1.50",
            "1e3",
            "-0",
            "12345678.0",
        ],
        '[{"a": " é\\n"}, {"a": true}, {"a": {"z": 1, "b": [2]}}]': [
            " é\n",
            "true",
            '{"z":1,"b":[2]}',
        ],
        '[{"a": "\\"a\\": 1.0"}, {"A": 1}, {"a": null}]': ['"a": 1.0', None, None],
        '[7, {"a": 2.50}, "{\\"a\\": 1}", null, [{"a": 1}], ""]': [
            "-",
            "2.50",
            "-",
            "-",
            "-",
            "-",
        ],
        ' {"x": {"a": "p"}, "y": 3, "z": {"a": 4}}': ["p", "-", "4"],
        '[{"a": {"a": 5}}, {"a": [1.50, 1e2, "3", {"b": -0}]}, {"a": 2.50}, {"a": "7 \\"8"}]': [
            '{"a":5}',
            '[1.50,1e2,"3",{"b":-0}]',
            "2.50",
            '7 "8',
        ],
        '{"a": "bare"}': ["-"],
        "[]": [],
    }
    actual = evaluate_column_function(
        spark,
        lambda text: json_text.parse_json_items(text, ["a"]),
        [*cases, "null", '"[]"'],
    )
    assert list(map(extract_values, actual[:-2])) == [*cases.values()]
    assert actual[-2:] == [None, None]

    nested_texts = [f'{{"before": [1], "list": {text}, "after": 2}}' for text in cases]
    actual = evaluate_column_function(
        spark,
        lambda text: json_text.parse_json_items(text, ["a"], under="list"),
        nested_texts,
    )
    assert list(map(extract_values, actual)) == [*cases.values()]


CSV_TEXTS = [
    *make_random_texts(
        ['"', '"', ",", "\r", "\n", "\r\n", "a", " ", "\\", "é", "\ufeff"], 4000, 12
    ),
    *["\ufeff", "\ufeff\r\n", "\ufeff\r\na,b", "a\u2028b\x85c\x0bd"],
    '"' + 'x""\n' * 20_000 + '",' + "y," * 20_000,
]


def test_csv_parsing_matches_python_csv_reader(spark):
    def parse_csv(text):
        return F.transform(csv_text.split_csv_records(text), csv_text.parse_csv_fields)

    rows_by_text = dict(
        zip(
            CSV_TEXTS,
            evaluate_column_function(spark, parse_csv, CSV_TEXTS),
            strict=True,
        )
    )
    assert {
        text: rows for text, rows in rows_by_text.items() if rows != read_csv(text)
    } == {}


def test_fast_path_and_exact_csv_field_parsing_agree(spark):
    fragments = [
        '"',
        ",",
        "\r",
        "\n",
        "a",
        " ",
        "\t",
        "\\",
        "#",
        "'",
        "\0",
        "\uffff",
        "\ufeff",
        "😀",
    ]
    values = make_random_texts(fragments, 9000, 4)
    csv_buffer = io.StringIO()
    for quoting, field_count in [
        (csv.QUOTE_MINIMAL, 3),
        (csv.QUOTE_ALL, 3),
        (csv.QUOTE_MINIMAL, 2),
    ]:
        rows = (
            values[start : start + field_count]
            for start in range(0, len(values), field_count)
        )
        csv.writer(csv_buffer, quoting=quoting).writerows(rows)
    texts = [csv_buffer.getvalue(), *CSV_TEXTS]
    records_df = make_df(spark, "no int, text string", enumerate(texts)).select(
        "no", F.posexplode(csv_text.split_csv_records("text")).alias("line", "record")
    )
    expected = to_multiset(
        (text_index, row_index, *(value or None for value in (row + [""] * 3)[:3]))
        for text_index, text in enumerate(texts)
        for row_index, row in enumerate(read_csv(text))
    )
    actual = to_multiset(
        csv_text.with_parsed_fields(records_df, "record", "abc", usual_counts=(2, 3))
    )
    assert (actual - expected, expected - actual) == ({}, {})


def test_extract_csv_header_returns_first_record(spark):
    first_records = evaluate_column_function(
        spark, lambda text: F.get(csv_text.split_csv_records(text), 0), CSV_TEXTS
    )
    assert evaluate_column_function(spark, csv_text.extract_csv_header, CSV_TEXTS) == [
        record or "" for record in first_records
    ]


def test_field_can_be_appended_after_padding_or_truncating(spark):
    def append_column(text):
        def append_field(record):
            return F.concat(csv_text.pad_or_truncate_fields(record, 3), F.lit(",end\n"))

        return F.array_join(
            F.transform(csv_text.split_csv_records(text), append_field), ""
        )

    for text, rewritten in zip(
        CSV_TEXTS,
        evaluate_column_function(spark, append_column, CSV_TEXTS),
        strict=True,
    ):
        expected = [[*(row + [""] * 3)[:3], "end"] for row in read_csv(text)]
        assert read_csv("\ufeff" + rewritten) == expected


def test_format_csv_line_round_trips(spark):
    values = [*CSV_TEXTS[:500], None]
    lines = evaluate_column_function(
        spark, lambda value: csv_text.format_csv_line(F.lit(1), value), values
    )
    assert read_csv("".join(lines)) == [["1", value or ""] for value in values]
