"""Test search, export and forecasts using registry data built for each test case."""

from datetime import date

import pytest

from rollbook.errors import InvalidRequest
from rollbook.models.star import LiveStarSchema, PublishedStarSchema
from rollbook.serving import dashboard, growth, saved_searches
from rollbook.serving.export import EXPORT_HEADERS, export_search
from rollbook.serving.search import (
    SearchFilters,
    get_enterprise_details,
    get_page_after,
    get_search_page,
)
from tests.support import (
    activities,
    to_multiset,
    make_df,
    collect_as_dict,
    make_raw_row,
    read_csv,
)

AS_OF = date(2026, 8, 1)
SHOP_NAMES = [f"SHOP {number:04d}" for number in range(1234)]


def make_star(spark, rows):
    return LiveStarSchema(make_df(spark, "raw_records", rows))


@pytest.mark.parametrize(
    "filters",
    [
        {},
        {"state_name": ""},
        {"name_text": "a"},
        {"name_text": "a" * 201},
        {"nic_code": "1" * 11},
    ],
)
def test_rejects_missing_or_invalid_search_filters(filters):
    with pytest.raises(InvalidRequest):
        SearchFilters(**filters)


@pytest.mark.parametrize(
    "ask",
    [
        lambda star: get_search_page(star, SearchFilters("shop"), page_no=0),
        lambda star: get_search_page(star, SearchFilters("shop"), page_size=25),
        lambda star: dashboard.get_top_states(star, 21),
        lambda star: growth.compute_monthly_growth(star, AS_OF, months_back=5),
        lambda star: growth.forecast_monthly(star, AS_OF, months_ahead=13),
    ],
)
def test_rejects_out_of_range_parameters(spark, ask):
    with pytest.raises(InvalidRequest):
        ask(make_star(spark, []))


def test_pagination_handles_early_deep_and_out_of_range_pages(spark, any_group_size):
    star = make_star(spark, map(make_raw_row, SHOP_NAMES))
    page_cases = {2: 2, 12: 12, 99: 13}
    requests_df = make_df(
        spark,
        "search_requests",
        [(page_no, "shop", None, None, None, page_no, 100) for page_no in page_cases],
    )
    saved_search_rows = saved_searches.pages(star, requests_df).collect()
    for page_no, clamped_page_no in page_cases.items():
        expected = dict(
            list(enumerate(SHOP_NAMES, 1))[
                (clamped_page_no - 1) * 100 : clamped_page_no * 100
            ]
        )
        page = get_search_page(star, SearchFilters("shop"), page_no, 100).collect()
        assert {row.result_no: row.enterprise_name for row in page} == expected
        assert {row[-5:] for row in page} == {
            (1234, 13, clamped_page_no, clamped_page_no < 13, True)
        }
        request_rows = [row for row in saved_search_rows if row.request_id == page_no]
        assert {row.result_no: row.enterprise_name for row in request_rows} == expected


def test_keyset_pagination_breaks_ties_by_key(spark):
    star = make_star(
        spark, [make_raw_row("SHOP", lg_dt_code=str(code)) for code in range(25)]
    )
    first_page, second_page = (
        sorted(get_search_page(star, SearchFilters("shop"), page_no, 10).collect())
        for page_no in (1, 2)
    )
    next_page = get_page_after(
        star, SearchFilters("shop"), first_page[-1], 10
    ).collect()
    assert [row.enterprise_key for row in next_page] == [
        row.enterprise_key for row in second_page
    ]


def test_district_name_shared_by_two_states_counts_once_by_default(spark):
    star = make_star(spark, [make_raw_row("A"), make_raw_row("B", state_name="SOUTH")])
    assert to_multiset(dashboard.get_summary_tiles(star)) == to_multiset([(2, 2, 1, 0)])
    assert to_multiset(
        dashboard.get_summary_tiles(star, districts_per_state=True)
    ) == to_multiset([(2, 2, 2, 0)])


def test_filters_combine_and_wildcards_can_be_disabled(spark):
    star = make_star(
        spark,
        [
            make_raw_row("100% ÉCRU", activities=activities("1", "1", "2")),
            make_raw_row(
                "100 FINE écru", activities=activities("2"), state_name="SOUTH"
            ),
            make_raw_row("100% ECRU"),
        ],
    )
    expected_counts = {
        SearchFilters("0% é"): 2,
        SearchFilters("0% é", literal_name=True): 1,
        SearchFilters(nic_code="1"): 1,
        SearchFilters("100", "SOUTH", "HILL", "2"): 1,
        SearchFilters(state_name="south"): 0,
    }
    assert {
        filters: get_search_page(star, filters).count() for filters in expected_counts
    } == expected_counts


def test_csv_export_round_trip_preserves_values_and_order(spark, tmp_path):
    addresses = ['a, "b"', "c\\", "d\r\ne\nf", "दुकान", None, "NULL", "not exported"]
    star = make_star(
        spark,
        [
            make_raw_row(f"N{i}", communication_address=address)
            for i, address in enumerate(addresses)
        ],
    )
    path = tmp_path / "export.csv"
    exported_df = export_search(
        star, SearchFilters(state_name="NORTH"), str(path), max_rows=6
    )

    assert [file.name for file in tmp_path.iterdir()] == ["export.csv"]
    assert path.read_bytes().startswith(b"\xef\xbb\xbfEnterprise Name,State,")
    _, *rows = read_csv(path.read_bytes().decode())
    assert rows == [
        [f"N{i}", "NORTH", "HILL", "403001", address or "", "IND", "1", "2025-02-01"]
        for i, address in enumerate(addresses[:6])
    ]
    assert to_multiset(exported_df) == to_multiset(
        (row_no, *row) for row_no, row in enumerate(rows, 1)
    )

    export_search(star, SearchFilters(state_name="NOWHERE"), str(path))
    assert read_csv(path.read_bytes().decode()) == [list(EXPORT_HEADERS.values())]


def test_get_enterprise_details_filters_by_key(published):
    star = PublishedStarSchema(published)
    expected = get_enterprise_details(star).filter("size(activities) > 1").first()
    assert get_enterprise_details(star, expected.enterprise_key).collect() == [expected]
    assert get_enterprise_details(star, "unknown").isEmpty()


@pytest.mark.parametrize(
    ("history", "projection"),
    [
        ({}, {}),
        ({"11/2025": 2}, {"2025-12": 2, "2026-01": 2, "2026-02": 2}),
        ({"01/2026": 5, "05/2026": 3}, {"2026-06": 1, "2026-07": 0, "2026-08": 0}),
        (
            {"01/2026": 1, "02/2026": 1, "03/2026": 2, "04/2026": 2},
            {"2026-05": 2, "2026-06": 3, "2026-07": 3},
        ),
    ],
)
def test_forecast_handles_short_series_declines_and_rounding_ties(
    spark, history, projection
):
    rows = [
        make_raw_row(name, registration_date=f"15/{month}")
        for month, count in {"07/2024": 9, **history}.items()
        for name in SHOP_NAMES[:count]
    ]
    forecast_df = growth.forecast_monthly(make_star(spark, rows), AS_OF)
    assert forecast_df.filter("NOT projected").count() == len(history)
    assert (
        collect_as_dict(forecast_df.filter("projected"), "period", "enterprises")
        == projection
    )


def test_empty_registry_returns_zero_totals_and_null_freshness(spark):
    assert to_multiset(
        dashboard.get_summary_tiles(make_star(spark, []))
    ) == to_multiset([(0, 0, 0, 0)])
    assert to_multiset(
        dashboard.get_data_freshness(make_star(spark, [make_raw_row("123")]))
    ) == to_multiset([(None, None)])
