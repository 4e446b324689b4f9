"""Paginated search of the register by name, location and industry."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rollbook.errors import InvalidRequest, require_range
from rollbook.functions.text import contains_pattern
from rollbook.models.star import StarSchema
from rollbook.operators.leading import top_n_rows

# Search form limits: minimum and maximum length of each filter, and allowed page sizes.
FILTER_LENGTH_LIMITS = {
    "name_text": (2, 200),
    "state_name": (0, 100),
    "district_name": (0, 100),
    "nic_code": (0, 10),
}
PAGE_SIZES = (10, 20, 50, 100)
DEFAULT_PAGE_SIZE = 20

RESULT_ORDER = ("enterprise_name", "enterprise_key")
RESULT_COLUMNS = (
    "enterprise_key",
    "enterprise_name",
    "communication_address",
    "state_name",
    "district_name",
    "pincode",
    "registration_date",
)
_DETAIL_COLUMNS = (*RESULT_COLUMNS[:-1], "country", "sme_flag", "registration_date")


@dataclass(frozen=True)
class SearchFilters:
    """Enterprise search filters, combined with AND. At least one is required.

    Name matching is case-insensitive and supports the wildcards ``%`` and ``_`` unless
    ``literal_name`` is set. The other filters require an exact match.
    """

    name_text: str | None = None
    state_name: str | None = None
    district_name: str | None = None
    nic_code: str | None = None
    literal_name: bool = False

    def __post_init__(self) -> None:
        filters = {name: getattr(self, name) for name in FILTER_LENGTH_LIMITS}
        for name, value in filters.items():
            if value is not None:
                require_range(
                    f"the length of {name}", len(value), *FILTER_LENGTH_LIMITS[name]
                )
        if not any(filters.values()):
            raise InvalidRequest(f"a search needs at least one of {', '.join(filters)}")

    def matches(self, star: StarSchema, *columns: str) -> DataFrame:
        """Return the given columns, with one row per matching enterprise."""
        read_columns = dict.fromkeys(
            [*columns, "enterprise_name", "state_name", "district_name"]
        )
        df = (
            star.activities(*read_columns)
            if self.nic_code
            else star.enterprises(*read_columns)
        )
        for column in ("state_name", "district_name", "nic_code"):
            if filter_value := getattr(self, column):
                df = df.filter(F.col(column) == filter_value)
        if self.name_text:
            contains = F.contains if self.literal_name else contains_pattern
            df = df.filter(
                contains(F.lower("enterprise_name"), F.lower(F.lit(self.name_text)))
            )
        return df.select(*columns)


def get_search_page(
    star: StarSchema,
    filters: SearchFilters,
    page_no: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return a page of matches sorted by name, with totals. Cap ``page_no`` at the last page."""
    _validate_page_size(page_size)
    if page_no < 1:
        raise InvalidRequest("pages are numbered from 1")
    matches_df = star.reusable(filters.matches(star, *RESULT_COLUMNS))
    total = matches_df.count()
    total_pages = max(1, math.ceil(total / page_size))
    page_no = min(page_no, total_pages)
    offset = (page_no - 1) * page_size
    ranked_df = top_n_rows(matches_df, RESULT_ORDER, offset + page_size, total)
    return ranked_df.filter(f"rank_no > {offset}").selectExpr(
        "rank_no AS result_no",
        *RESULT_COLUMNS,
        f"{total}L AS total",
        f"{total_pages}L AS total_pages",
        f"{page_no}L AS page_no",
        f"{page_no < total_pages} AS has_next",
        f"{page_no > 1} AS has_prev",
    )


def get_page_after(
    star: StarSchema,
    filters: SearchFilters,
    last_seen: Row,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the page after ``last_seen`` using keyset pagination; cost is independent of depth."""
    _validate_page_size(page_size)
    cursor = F.struct(
        *(F.lit(last_seen[column]).alias(column) for column in RESULT_ORDER)
    )
    remaining_df = filters.matches(star, *RESULT_COLUMNS).filter(
        F.struct(*RESULT_ORDER) > cursor
    )
    return remaining_df.orderBy(*RESULT_ORDER).limit(page_size)


def get_enterprise_details(
    star: StarSchema, enterprise_key: str | None = None
) -> DataFrame:
    """Return details and activities for one or all enterprises; an unknown key yields no rows."""
    details_df = star.profiles(*_DETAIL_COLUMNS)
    if enterprise_key is None:
        return details_df
    return details_df.filter(F.col("enterprise_key") == enterprise_key)


def _validate_page_size(page_size: int) -> None:
    if page_size not in PAGE_SIZES:
        raise InvalidRequest(f"the page size must be one of {PAGE_SIZES}")
