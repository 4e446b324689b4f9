"""Dashboard metrics and lookup lists for the search form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import require_range
from rollbook.functions.text import industry_label
from rollbook.functions.times import format_display_date, next_refresh_day
from rollbook.models.star import StarSchema
from rollbook.operators.leading import top_per_group
from rollbook.operators.ordering import OrderedGroups
from rollbook.operators.tallies import sum_by_key, union_all
from rollbook.sources.scratch import checkpoint

MAX_TOP_N = 20


def get_lookup_lists(star: StarSchema) -> DataFrame:
    """Return the sorted ``states``, ``districts`` (per ``parent`` state) and ``nic_codes``."""
    geography_unpivot_expr = """
        stack(2, 'states', '', state_name, 'districts', state_name, district_name)
        AS (list_name, parent, entry)
    """
    geography_df = (
        star.geography().selectExpr(geography_unpivot_expr).dropna().distinct()
    )
    codes_df = star.industries().selectExpr(
        "'nic_codes' AS list_name",
        "'' AS parent",
        "nic_code AS entry",
        "nic_description",
    )
    entries_df = checkpoint(union_all([geography_df, codes_df]))
    list_keys = ["list_name", "parent"]
    return (
        OrderedGroups(entries_df, list_keys)
        .number(entries_df, ["entry"], "no")
        .selectExpr(
            *list_keys, "entry", "int(no) AS entry_no", "nic_description AS description"
        )
    )


def get_summary_tiles(star: StarSchema, districts_per_state: bool = False) -> DataFrame:
    """Return a single row of enterprise, state, district and industry totals.

    A district name shared by several states is counted once, or once per state if
    ``districts_per_state`` is set.
    """
    district_counts = star.census("state_name", "district_name")
    count_districts = F.count if districts_per_state else F.count_distinct
    totals_df = district_counts.totals.agg(
        F.sum("enterprises").alias("total_enterprises"),
        F.count_distinct("state_name").alias("total_states"),
        count_districts("district_name").alias("total_districts"),
    )
    return sum_by_key(
        [], totals_df, district_counts.industries.selectExpr("1 AS total_industries")
    )


def get_data_freshness(star: StarSchema) -> DataFrame:
    """Return the dates of the latest published load and the next scheduled refresh after it."""
    latest_load_df = star.load_times().selectExpr("date(max(ingested_at)) AS day")
    return latest_load_df.select(
        format_display_date("day").alias("last_updated"),
        format_display_date(next_refresh_day("day")).alias("next_scheduled"),
    )


def get_top_states(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the top states by enterprise count, breaking ties by name."""
    enterprises_df = star.enterprises("state_name").dropna()
    counts_df = enterprises_df.groupBy("state_name").agg(
        F.count("*").alias("enterprises")
    )
    return _rank_by_enterprise_count(counts_df, "state_name", count).select(
        "rank_no", "state_name", "enterprises"
    )


def get_top_industries(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the top industries by enterprise count with display labels, breaking ties by code."""
    label = industry_label("nic_code", "nic_description").alias("label")
    ranked_df = _rank_by_enterprise_count(star.industry_sizes(), "nic_code", count)
    return ranked_df.select("rank_no", "nic_code", label, "enterprises")


def get_top_industries_by_state(star: StarSchema, count: int = 10) -> DataFrame:
    """Return each state's top industries with their share of the state's total enterprises."""
    state_counts = star.census("state_name")
    ranked_df = _rank_by_enterprise_count(
        state_counts.by_industry, "nic_code", count, "state_name"
    )
    state_totals_df = state_counts.totals.withColumnRenamed("enterprises", "state_size")
    return ranked_df.join(state_totals_df, "state_name").selectExpr(
        "state_name",
        "nic_code",
        "rank_no",
        "nic_description",
        "enterprises",
        "enterprises / state_size AS share",
    )


def _rank_by_enterprise_count(
    counts_df: DataFrame, tiebreaker: str, count: int, *group_keys: str
) -> DataFrame:
    require_range("the length of a ranking", count, 1, MAX_TOP_N)
    return top_per_group(
        counts_df, group_keys, [F.desc("enterprises"), tiebreaker], count
    )
