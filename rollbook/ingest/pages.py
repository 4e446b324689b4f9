"""Validate, deduplicate and parse landed API responses, and detect missing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.json_text import (
    variant_to_integer,
    parse_json_items,
    parse_json_object,
    variant_to_string,
)
from rollbook.functions.keys import batch_id
from rollbook.functions.rules import first_match, with_columns_evaluated_once
from rollbook.operators.leading import keep_first
from rollbook.operators.ordering import OrderedGroups
from rollbook.schemas import RECORD_COLUMNS, SOURCE_FIELDS
from rollbook.sources.scratch import checkpoint, write_scratch_table

STATE_KEY = ("run_id", "source_state")
PAGE_KEY = (*STATE_KEY, "page_offset")

_PAGE_SCHEMA = {"status": "string", "total": "variant", "records": "array<string>"}
_RESPONSE_REJECTION_RULES = {
    "REQUEST_FAILED": "http_status IS NULL",
    "RATE_LIMITED": "http_status = 429",
    "HTTP_5XX": "http_status IN (500, 502, 503, 504)",
    "HTTP_CLIENT_ERROR": "http_status >= 400",
    "INVALID_API_RESPONSE": "page IS NULL",
    "API_RESPONSE_ERROR": "page.status IS DISTINCT FROM 'ok'",
}
_IS_SHORT_PAGE = (
    "record_count < page_limit AND try_add(page_offset, record_count) < source_total"
)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``refusal``, the rejection reason for each response, or null if it is valid.

    A readable page also gets its ``record_count`` and the ``source_total`` that it reports. Each
    response is validated independently, so this also works on streaming DataFrames.
    """
    parsed = with_columns_evaluated_once(
        responses, page=parse_json_object("body_text", _PAGE_SCHEMA)
    )
    digits = F.regexp_substr(variant_to_string("page.total"), F.lit(r"\A\d+\z"))
    total = F.coalesce(
        variant_to_integer("page.total"), digits.try_cast("bigint"), F.lit(0)
    )
    count = F.expr("CAST(coalesce(array_size(page.records), 0) AS bigint)")
    is_valid = F.isnull("refusal")
    return (
        parsed.withColumn("refusal", first_match(_RESPONSE_REJECTION_RULES))
        .withColumns(
            {
                "record_count": F.when(is_valid, count),
                "source_total": F.when(is_valid, total),
            }
        )
        .withColumn(
            "refusal", first_match({"SHORT_PAGE": _IS_SHORT_PAGE}, F.col("refusal"))
        )
        .drop("page")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Drop each response's body and add an ``outcome``: ACCEPTED, REPEAT or its rejection reason.

    The earliest valid response for each page is accepted.
    """
    validated = checkpoint(validate_responses(responses).drop("body_text"))
    accepted = (
        validated.filter("refusal IS NULL")
        .groupBy(*PAGE_KEY)
        .agg(F.min("response_id").alias("response_id"))
        .selectExpr("response_id", "'ACCEPTED' AS outcome")
    )
    joined = validated.join(accepted, "response_id", "left")
    return joined.withColumn("outcome", F.expr("coalesce(refusal, outcome, 'REPEAT')"))


def get_accepted_responses(responses: DataFrame) -> DataFrame:
    """Return the accepted response for each page, including its body.

    Most pages have one response, so duplicates are detected from the keys alone and only their
    bodies are shuffled.
    """
    duplicate_keys = write_scratch_table(
        responses.groupBy(*PAGE_KEY).count().filter("count > 1")
    )
    unique_responses, duplicate_responses = (
        validate_responses(
            responses.join(duplicate_keys, list(PAGE_KEY), join_type)
        ).filter("refusal IS NULL")
        for join_type in ("anti", "semi")
    )
    return unique_responses.unionByName(
        keep_first(duplicate_responses, PAGE_KEY, ["response_id"])
    )


def parse_page_records() -> Column:
    """Parse the records in a valid page's body into structs of the source fields."""
    return parse_json_items("body_text", SOURCE_FIELDS, under="records")


def with_records(pages: DataFrame) -> DataFrame:
    """Replace the body of each valid page with its parsed ``records``."""
    records = F.when(F.expr("record_count > 0"), parse_page_records())
    return pages.withColumn("records", records).drop("body_text")


def explode_records(pages: DataFrame) -> DataFrame:
    """Explode ``records`` into rows with nine string fields, using empty strings for nulls."""
    # An inner explode would make Catalyst parse each body again to filter out empty arrays.
    exploded = pages.select(
        "response_id",
        batch_id(*PAGE_KEY).alias("batch_id"),
        F.posexplode_outer("records").alias("place", "record"),
    ).filter("place IS NOT NULL")
    field_mapping = zip(SOURCE_FIELDS, RECORD_COLUMNS, strict=True)
    return exploded.selectExpr(
        "response_id",
        "place + 1 AS record_no",
        "batch_id",
        *(
            f"coalesce(record.{field}, '') AS {column}"
            for field, column in field_mapping
        ),
    )


def summarize_pages(validated_responses: DataFrame) -> DataFrame:
    """Aggregate the output of ``validate_responses`` by page.

    ``first_good`` describes the accepted response, if any.
    """
    return validated_responses.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("responses"),
        F.count("refusal").alias("refused_responses"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.expr(
            "min(struct(response_id, record_count, source_total)) FILTER (WHERE refusal IS NULL)"
        ).alias("first_good"),
    )


def check_completeness(responses: DataFrame) -> DataFrame:
    """Classify each requested page as UNANSWERED, GAP, OVERLAP or OK.

    ``gap`` is the distance from the end of the previous accepted page. On a state's last accepted
    page, ``missing_tail`` is the number of records that the source reports beyond that page.
    """
    pages = checkpoint(_get_page_extents(responses))
    state_groups = OrderedGroups(pages, STATE_KEY)
    page_end = F.col("page_end")
    pages = state_groups.last_before(pages, ["page_offset"], page_end, "previous_end")
    pages = state_groups.last_before(
        pages, [F.desc("page_offset")], page_end, "next_end"
    )
    gap = "if(record_count IS NULL, NULL, try_subtract(page_offset, coalesce(previous_end, 0)))"
    verdict_rules = {
        "UNANSWERED": "record_count IS NULL",
        "GAP": "gap > 0",
        "OVERLAP": "gap < 0",
    }
    missing_tail = """
        CASE WHEN record_count IS NULL THEN NULL
             WHEN next_end IS NULL THEN greatest(try_subtract(source_total, page_end), 0)
             ELSE 0 END
    """
    return pages.withColumn("gap", F.expr(gap)).select(
        *PAGE_KEY,
        "responses",
        first_match(verdict_rules, "OK").alias("verdict"),
        "record_count",
        "gap",
        F.expr(missing_tail).alias("missing_tail"),
    )


def find_missing_ranges(responses: DataFrame) -> DataFrame:
    """Return the offset ranges to refetch, from ``from_offset`` to ``to_offset`` (exclusive).

    ``reason`` is GAP for uncovered offsets before an accepted page, TAIL for offsets from the last
    accepted page to the highest reported total, or NO_PAGE for a state whose total is unknown.
    """
    pages = checkpoint(_get_page_extents(responses))
    non_empty_pages = pages.filter("record_count > 0")
    gaps = (
        OrderedGroups(non_empty_pages, STATE_KEY)
        .max_before(non_empty_pages, ["page_offset"], F.col("page_end"), "covered")
        .selectExpr(
            *STATE_KEY, "'GAP' AS reason", "covered", "page_offset AS to_offset"
        )
    )
    tail_ranges = pages.groupBy(*STATE_KEY).agg(
        F.expr("if(count(record_count) > 0, 'TAIL', 'NO_PAGE') AS reason"),
        F.expr("max(page_end) FILTER (WHERE record_count > 0) AS covered"),
        F.expr("max(source_total) AS to_offset"),
    )
    return (
        gaps.unionByName(tail_ranges)
        .selectExpr(
            *STATE_KEY, "reason", "greatest(covered, 0) AS from_offset", "to_offset"
        )
        .filter("from_offset < to_offset OR reason = 'NO_PAGE'")
    )


def _get_page_extents(responses: DataFrame) -> DataFrame:
    """Return each requested page's offset range, with a null end if no response was accepted."""
    return summarize_pages(validate_responses(responses)).selectExpr(
        *PAGE_KEY,
        "responses",
        "first_good.record_count",
        "first_good.source_total",
        "try_add(page_offset, first_good.record_count) AS page_end",
    )
