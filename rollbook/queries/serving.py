"""Search, export, dashboard metrics and forecasts, computed directly from the raw table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.queries.workspace import build_live_star
from rollbook.serving import dashboard, export, growth, saved_searches, search
from rollbook.serving.search import SearchFilters, get_search_page
from rollbook.sources.scratch import new_folder_path
from rollbook.sources.tables import read_table

DEFAULT_STATE = "MARVESHA"
DEFAULT_AS_OF = date(2026, 8, 1)
_DEFAULT_EXPORT = SearchFilters(state_name=DEFAULT_STATE)


def search_by_name(
    spark: SparkSession,
    data_dir: str,
    name: str = "trade",
    page_no: int = 2,
    page_size: int = 20,
) -> DataFrame:
    """Return one page of enterprises whose name contains the given text."""
    return get_search_page(
        build_live_star(spark, data_dir),
        SearchFilters(name_text=name),
        page_no,
        page_size,
    )


def search_by_location(
    spark: SparkSession,
    data_dir: str,
    state: str | None = DEFAULT_STATE,
    district: str | None = "TOLIMBAR CITY",
    page_no: int = 500,
    page_size: int = 100,
) -> DataFrame:
    """Return one page of enterprises in the given state and district."""
    filters = SearchFilters(state_name=state, district_name=district)
    return get_search_page(
        build_live_star(spark, data_dir), filters, page_no, page_size
    )


def search_by_industry(
    spark: SparkSession,
    data_dir: str,
    code: str = "52417",
    page_no: int = 1,
    page_size: int = 50,
) -> DataFrame:
    """Return one page of enterprises with the given industry code."""
    return get_search_page(
        build_live_star(spark, data_dir),
        SearchFilters(nic_code=code),
        page_no,
        page_size,
    )


def search_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result, match count and page count of each saved search."""
    requests = read_table(spark, data_dir, "search_requests")
    return saved_searches.totals(build_live_star(spark, data_dir), requests)


def search_request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of enterprises for each saved search."""
    requests = read_table(spark, data_dir, "search_requests")
    return saved_searches.pages(build_live_star(spark, data_dir), requests)


def search_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filters: SearchFilters = _DEFAULT_EXPORT,
) -> DataFrame:
    """Write the search results to ``enterprises.csv`` and return the exported rows."""
    path = f"{output_dir or new_folder_path(spark, 'export')}/enterprises.csv"
    return export.export_search(build_live_star(spark, data_dir), filters, path)


def enterprise_details(
    spark: SparkSession, data_dir: str, enterprise_key: str | None = None
) -> DataFrame:
    """Return enterprise detail records, optionally filtered by ``enterprise_key``."""
    return search.get_enterprise_details(
        build_live_star(spark, data_dir), enterprise_key
    )


def lookup_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options for the search form."""
    return dashboard.get_lookup_lists(build_live_star(spark, data_dir))


def summary_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enterprises, states, districts and industries."""
    return dashboard.get_summary_tiles(build_live_star(spark, data_dir))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when the data was last loaded and when the next refresh is due."""
    return dashboard.get_data_freshness(build_live_star(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the states with the most enterprises."""
    return dashboard.get_top_states(build_live_star(spark, data_dir), count)


def top_industries(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the industries with the most enterprises."""
    return dashboard.get_top_industries(build_live_star(spark, data_dir), count)


def state_top_industries(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top industries in each state."""
    return dashboard.get_top_industries_by_state(
        build_live_star(spark, data_dir), count
    )


def registrations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration counts and growth per year."""
    return growth.compute_yearly_growth(build_live_star(spark, data_dir))


def industry_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration counts and growth per state, industry and year."""
    return growth.compute_yearly_growth_by_state_industry(
        build_live_star(spark, data_dir)
    )


def registrations_by_month(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    months_back: int = 24,
) -> DataFrame:
    """Return registration counts and growth per month."""
    return growth.compute_monthly_growth(
        build_live_star(spark, data_dir), as_of, months_back
    )


def monthly_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    months_ahead: int = 3,
) -> DataFrame:
    """Extend the monthly registration series with a linear trend forecast."""
    return growth.forecast_monthly(
        build_live_star(spark, data_dir), as_of, months_ahead=months_ahead
    )


def district_forecast(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each district's registrations three months ahead."""
    return growth.forecast_by_district(build_live_star(spark, data_dir), as_of)


def forecast_backtest(
    spark: SparkSession, data_dir: str, first_month: date = date(2026, 4, 1)
) -> DataFrame:
    """Backtest each state's trend forecast against three months of actuals."""
    return growth.backtest(build_live_star(spark, data_dir), first_month)
