"""Tests for cast, text, key and date/time column expressions."""

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rollbook.functions import casts, keys, names, text, times
from rollbook.sources.layout import (
    BUCKET_LAYOUT,
    extract_partition_value,
    encode_path_segment,
    encode_path_segment_str,
)
from rollbook.session import temporary_settings
from tests.support import evaluate_column_function, make_df


def assert_cases(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_int_parsing_rounds_half_away_from_zero_and_never_raises(spark, ansi):
    valid_cases = {
        "35": 35,
        "35.0": 35,
        "35.5": 36,
        "-35.5": -36,
        " +007 ": 7,
        "3.5e1": 35,
        "5E-1": 1,
        ".5": 1,
        "5.": 5,
        "0e99": 0,
        "1e-999999999": 0,
        "0.49999999999999999999": 0,
        "0" * 60 + "12": 12,
        "2147483647.4": 2147483647,
        "-2147483648": -2147483648,
    }
    invalid_inputs = [
        "",
        " ",
        "NA",
        "NaN",
        "Infinity",
        "1 2",
        "\t1",
        "1\n",
        "1d",
        "0x1",
        "१२",
        None,
    ]
    overflow_inputs = ["2147483647.5", "99999999999", "1e999999999"]
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_cases(
            spark,
            casts.try_parse_int,
            {**valid_cases, **dict.fromkeys(invalid_inputs + overflow_inputs)},
        )


def test_pincodes_have_six_characters(spark):
    cases = {
        "744105.0": "744105",
        "403001.6": "403002",
        "123": "000123",
        "1234567": "123456",
        "403 001": None,
        "NaN": None,
    }
    assert_cases(spark, casts.try_parse_pincode, cases)


def test_dates_are_parsed_as_day_month_year(spark):
    valid_cases = {
        "31/12/2024": date(2024, 12, 31),
        " 1/2/2024 ": date(2024, 2, 1),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid_inputs = [
        "2024-12-31",
        "32/01/2024",
        "29/02/2023",
        "1/2/24",
        "1/2/0000",
        "1/2/2024\n",
        None,
    ]
    assert_cases(
        spark,
        casts.try_parse_dmy_date,
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_invalid_name_reason_is_consistent_with_is_valid_name(spark):
    expected_reasons = {
        None: "NULL_NAME",
        "   ": "BLANK",
        "\t": "NO_LETTER",
        "12.3": "NO_LETTER",
        "दुकान": "NO_LETTER",
        "1\nA": "LINE_FEED",
        "A1": None,
        "a\rb": None,
    }
    assert_cases(spark, text.invalid_name_reason, expected_reasons)
    assert_cases(
        spark,
        text.is_valid_name,
        {name: reason is None for name, reason in expected_reasons.items()},
    )


def test_normalization_uppercases_only_ascii(spark):
    assert_cases(
        spark, text.normalize_alphanumeric, {"M/s. Café-ß 24ı": "MSCAF24", None: None}
    )
    assert_cases(spark, text.ascii_upper, {"café ß": "CAFé ß"})


@pytest.mark.parametrize(
    ("pattern", "cases"),
    [
        ("a%c", {"xa\nbc": True, "ac": True, "ca": False}),
        ("a_c", {"a😀c": True, "ac": False, "abbc": False}),
        ("a\\b", {"a\\b": True, "ab": False}),
        ("\\_", {"\\x": True, "_": False}),
        (".*", {"x.*": True, "xy": False}),
        ("(.)%[$^]_", {"(.) [$^]!": True, "(x) [$^]!": False}),
        ("%%", {"": True}),
        ("a%" * 90 + "b", {"a" * 400: False, "a" * 400 + "b": True}),
    ],
)
def test_contains_pattern_supports_like_wildcards(spark, pattern, cases):
    assert_cases(
        spark, lambda value: text.contains_pattern(value, F.lit(pattern)), cases
    )


def test_hash_key_preserves_position_of_null_columns(spark):
    df = make_df(spark, "a string, b int, c date", [("é|x", None, date(987, 1, 2))])
    digest = hashlib.md5("é|x||0987-01-02".encode()).hexdigest()
    assert df.select(keys.hash_key("a", "b", "c")).first()[0] == digest


def test_next_refresh_is_strictly_later(spark):
    cases = {
        date(2026, 3, 1): date(2026, 3, 15),
        date(2026, 3, 14): date(2026, 3, 15),
        date(2026, 3, 15): date(2026, 4, 1),
        date(2026, 12, 31): date(2027, 1, 1),
    }
    assert_cases(spark, times.next_refresh_day, cases, "date")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_functions_are_independent_of_session_time_zone(spark, zone):
    timestamp_cases = {
        "2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30),
        "2026-11-01T11:00:00.25+05:30": datetime(2026, 11, 1, 5, 30, 0, 250_000),
        "2026-11-01T01:30-05": datetime(2026, 11, 1, 6, 30),
        "20260601T000007+0100": datetime(2026, 5, 31, 23, 0, 7),
        "2026-06-01T00:00:00": None,
        "2026-06-01": None,
        "2026-02-30T00:00:00Z": None,
        "2026-06-01T00:00:00+25:00": None,
    }
    run_id_cases = {
        "20260308T023000Z_3c9e51ab": datetime(2026, 3, 8, 2, 30),
        "20261301T000000Z_3c9e51ab": None,
        "20260101T240000Z": None,
        "2026": None,
    }
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_cases(spark, times.try_parse_iso_timestamp, timestamp_cases)
        assert_cases(spark, times.run_started_at, run_id_cases)
        assert_cases(
            spark, times.format_display_date, {date(2026, 9, 5): "05-Sep-2026"}, "date"
        )


def test_source_path_requires_bucket_uri_under_prefix(spark):
    cases = {
        "s3://b/registry/raw/a%20b.csv": "registry/raw/a%20b.csv",
        "gs://b/registry/raw/\n": "registry/raw/\n",
        "s3://b/registry/raw/": None,
        "s3:///registry/raw/x": None,
        "s3://b/other/registry/raw/x": None,
        "file://b/registry/raw/x": None,
    }
    assert_cases(spark, BUCKET_LAYOUT.source_path, cases)


def test_partition_value_comes_from_first_matching_directory(spark):
    cases = {
        "s3://b/state=A B/state=C/f": "A B",
        "state=/f": "",
        "s3://b/estate=A/f": None,
        "s3://b/state=file.csv": None,
    }
    assert_cases(spark, lambda uri: extract_partition_value(uri, "state"), cases)


def test_python_and_spark_encode_path_segments_identically(spark):
    values = ["UPPER HILLS", "a/b:c%d+e~f*g=h", "é😀", ""]
    assert_cases(
        spark,
        encode_path_segment,
        {value: encode_path_segment_str(value) for value in values},
    )


def test_name_normalization_ignores_word_order_legal_form_accents_and_script(spark):
    spellings = [
        "Sharma Traders",
        "M/S. TRADERS SHÁRMA PVT. LTD.",
        "sharma-traders (unit 2)",
    ]
    assert (
        evaluate_column_function(spark, names.tokenize_name, spellings)
        == [["sharma", "traders"]] * 3
    )
    phonetic_variants = [
        "Laxmi Kirana",
        "LAKSHMEE KIRAANA",
        "लक्ष्मी किराना",
        "લક્ષ્મી કિરાના",
    ]
    *variant_keys, other_key = evaluate_column_function(
        spark,
        lambda name: names.phonetic_key(names.tokenize_name(name)),
        [*phonetic_variants, "Laxmi Dairy"],
    )
    assert len(set(variant_keys)) == 1
    assert other_key not in variant_keys
