"""Evaluate a table of saved searches in a single pass over the register.

Evaluating every search against every enterprise would require a cross join. Instead, each search
gets one join key (``anchor``) that all its matches must have: its industry code, district or
state, or a bigram of its name text. Enterprises are exploded by their join keys, and the full
filters run only on the candidate pairs produced by an equi-join on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rules import first_match
from rollbook.functions.text import contains_pattern
from rollbook.models.star import StarSchema
from rollbook.operators.leading import MAX_TOP_COUNT, top_per_group
from rollbook.operators.merge import high_watermark
from rollbook.operators.ordering import OrderedGroups
from rollbook.serving.search import (
    DEFAULT_PAGE_SIZE,
    FILTER_LENGTH_LIMITS,
    PAGE_SIZES,
    RESULT_COLUMNS,
    RESULT_ORDER,
)
from rollbook.sources.scratch import checkpoint, write_scratch_table

# Name text without two adjacent non-wildcard characters gets the empty key, which every row has.
_SEARCH_JOIN_KEY = """
    coalesce(wanted_code, wanted_district, wanted_state, regexp_extract(wanted_name, '[^%_]{2}', 0))
"""
_ENTERPRISE_JOIN_KEYS = """
    array_distinct(concat(
        codes,
        array(district_name, state_name, ''),
        regexp_extract_all(lower_name, '(?s)(?=(..)).', 1)))
"""
_EXACT_FILTER_PREDICATE = """
    (wanted_state IS NULL OR state_name = wanted_state)
    AND (wanted_district IS NULL OR district_name = wanted_district)
    AND (wanted_code IS NULL OR array_contains(codes, wanted_code))
"""


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Apply pagination defaults and add a ``verdict`` column: BAD_PARAMETER, NO_FILTER or OK."""
    invalid_conditions = [
        *(
            f"length({name}) NOT BETWEEN {min_length} AND {max_length}"
            for name, (min_length, max_length) in FILTER_LENGTH_LIMITS.items()
        ),
        "page_no < 1",
        f"page_size NOT IN {PAGE_SIZES}",
    ]
    validation_rules = {
        "BAD_PARAMETER": " OR ".join(invalid_conditions),
        "NO_FILTER": f"concat_ws('', {', '.join(FILTER_LENGTH_LIMITS)}) = ''",
    }
    with_defaults_df = requests_df.fillna(
        {"page_no": 1, "page_size": DEFAULT_PAGE_SIZE}
    )
    return with_defaults_df.withColumn("verdict", first_match(validation_rules, "OK"))


def totals(star: StarSchema, requests_df: DataFrame) -> DataFrame:
    """Return each request's ``verdict`` and, if OK, its match count, page count and capped page."""
    validated_df = validate_requests(requests_df)
    return _with_totals(validated_df, _find_matches(star, validated_df)).drop(
        "page_size"
    )


def pages(star: StarSchema, requests_df: DataFrame) -> DataFrame:
    """Return each valid request's page of enterprises, numbered across all its matches.

    Matches are counted and ranked using only name and key; the remaining columns are joined only
    for rows on the requested pages.
    """
    validated_df = validate_requests(requests_df)
    matches_df = checkpoint(_find_matches(star, validated_df, *RESULT_ORDER))
    bounds_df = write_scratch_table(
        _with_totals(validated_df, matches_df).selectExpr(
            "request_id", "total", "page_size", "page_no * page_size AS last_no"
        )
    )
    with_bounds_df = matches_df.join(bounds_df, "request_id")
    shallow_df = with_bounds_df.filter(f"last_no <= {MAX_TOP_COUNT}")
    deep_df = with_bounds_df.filter(f"last_no > {MAX_TOP_COUNT}")
    deep_groups = OrderedGroups(
        deep_df, ["request_id"], at_most=high_watermark(bounds_df, "total")
    )
    ranked_df = top_per_group(
        shallow_df, ["request_id"], RESULT_ORDER, MAX_TOP_COUNT
    ).unionByName(deep_groups.number(deep_df, RESULT_ORDER, "rank_no"))
    page_rows_df = ranked_df.filter(
        "rank_no > last_no - page_size AND rank_no <= last_no"
    )
    page_keys_df = write_scratch_table(
        page_rows_df.selectExpr("request_id", "rank_no AS result_no", "enterprise_key")
    )
    details_df = star.enterprises(*RESULT_COLUMNS).join(
        page_keys_df, "enterprise_key", "semi"
    )
    return page_keys_df.join(details_df, "enterprise_key").select(
        "request_id", "result_no", *RESULT_COLUMNS
    )


def _find_matches(star: StarSchema, requests_df: DataFrame, *columns: str) -> DataFrame:
    searches_df = requests_df.filter("verdict = 'OK'").selectExpr(
        "request_id",
        "lower(coalesce(name_text, '')) AS wanted_name",
        "nullif(state_name, '') AS wanted_state",
        "nullif(district_name, '') AS wanted_district",
        "nullif(nic_code, '') AS wanted_code",
    )
    read_columns = dict.fromkeys(
        [*columns, "enterprise_name", "state_name", "district_name"]
    )
    enterprises_df = star.profiles(*read_columns).selectExpr(
        *read_columns,
        "activities.nic_code AS codes",
        "lower(enterprise_name) AS lower_name",
    )
    return (
        enterprises_df.selectExpr("*", f"explode({_ENTERPRISE_JOIN_KEYS}) AS anchor")
        .join(searches_df.selectExpr("*", f"{_SEARCH_JOIN_KEY} AS anchor"), "anchor")
        .filter(_EXACT_FILTER_PREDICATE)
        .filter(contains_pattern("lower_name", "wanted_name"))
        .select("request_id", *columns)
    )


def _with_totals(requests_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    counts_df = requests_df.join(
        matches_df.groupBy("request_id").count(), "request_id", "left"
    )
    page_count_expr = "greatest(1, (total + page_size - 1) div page_size)"
    return (
        counts_df.withColumn(
            "total", F.expr("if(verdict = 'OK', zeroifnull(count), NULL)")
        )
        .withColumn(
            "total_pages", F.expr(f"if(verdict = 'OK', {page_count_expr}, NULL)")
        )
        .withColumn(
            "page_no", F.expr("if(verdict = 'OK', least(page_no, total_pages), NULL)")
        )
        .selectExpr(
            "request_id",
            "verdict",
            "total",
            "total_pages",
            "page_no",
            "page_no < total_pages AS has_next",
            "page_no > 1 AS has_prev",
            "page_size",
        )
    )
