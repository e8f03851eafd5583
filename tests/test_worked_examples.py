"""Test report queries on small synthetic datasets against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime

import pytest

from homemarket.queries.catalog import QUERIES
from tests.support import make_records, rows, write_warehouse

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2025, month, 28) for month in (1, 2, 3, 4))


@dataclass(frozen=True)
class Example:
    """Overrides for default sale and listing records, and the expected rows after filtering by ``shown``."""

    expected: list[tuple]
    sales: list[dict] = field(default_factory=list)
    listings: list[dict] = field(default_factory=list)
    rates: dict[date, float] = field(default_factory=dict)
    shown: str = "true"


def make_sale(close_date: str | None, close_price: float | None, **overrides) -> dict:
    return {"close_date": close_date, "close_price": close_price, **overrides}


EXAMPLES = {
    "inventory_and_supply": Example(
        listings=[
            {"mls_status": "Active"},
            {"purchase_contract_date": "2025-01-31"},
            {
                "purchase_contract_date": None,
                "contract_status_change_date": "2025-03-01",
            },
            {"purchase_contract_date": None},
        ],
        sales=[{}, {"close_price": None}, {"listing_key": 1}],
        shown="yr_mo BETWEEN '2024-12' AND '2025-03'",
        expected=[
            ("North", "2024-12", 0, 0, None),
            ("North", "2025-01", 2, 0, None),
            ("North", "2025-02", 2, 0, None),
            ("North", "2025-03", 1, 2, 0.5),
        ],
    ),
    "city_price_trends": Example(
        sales=[
            make_sale("2024-03-09", 50),
            make_sale("2025-02-01", 100),
            make_sale("2025-02-28", 300),
            make_sale("2025-03-01", 400),
        ],
        expected=[
            ("North", "Alder", "2024-03", 1, 50, 50, None, None),
            ("North", "Alder", "2025-02", 2, 200, 200, None, None),
            ("North", "Alder", "2025-03", 1, 400, 300, 1, 7),
        ],
    ),
    "time_to_contract_curve": Example(
        listings=[
            *({"days_on_market": days} for days in (1.9, 5, 9, -1)),
            {"days_on_market": 5, "purchase_contract_date": "TBD"},
        ],
        expected=[
            ("North", 1, 4, 1, 0.75),
            ("North", 5, 3, 1, 0.5),
            ("North", 9, 1, 1, 0),
        ],
    ),
    "office_market_share": Example(
        sales=[
            {"list_office_name": "b", "close_price": 100, "buyer_office_name": "b"},
            {"list_office_name": "b", "close_price": 300},
            {"list_office_name": "B", "close_price": 400, "buyer_office_name": "b"},
            {"list_office_name": "a", "close_price": 200},
            {"list_office_name": None},
        ],
        expected=[
            ("North", 2025, 1, "B", 1, 400, 0, 0.4, 0.36),
            ("North", 2025, 2, "b", 2, 400, 1, 0.4, 0.36),
            ("North", 2025, 3, "a", 1, 200, 0, 0.2, 0.36),
        ],
    ),
    "rate_sensitivity_by_county": Example(
        sales=[
            *[make_sale("2025-01-05", 100)] * 3,
            *[make_sale("2025-02-05", 200)] * 2,
            make_sale("2025-03-05", 300),
        ],
        rates={date(2025, 1, 2): 5, date(2025, 2, 6): 6, date(2025, 3, 6): 7},
        expected=[
            ("North", 0, 3, -1, 1),
            ("North", 1, 3, -1, None),
            ("North", 2, 3, -(0.75**0.5), None),
            ("North", 3, 3, None, None),
        ],
    ),
    "export_quality_trend": Example(
        sales=[
            *[{"listing_key": 1, "exported_at": MARCH}] * 2,
            {"listing_key": 1, "exported_at": APRIL, "latitude": None},
            {"listing_key": None, "exported_at": APRIL, "close_date": "2025-04-01"},
        ],
        expected=[
            ("sold", "2025-03", 2, 0, 1, 0, 0),
            ("sold", "2025-04", 2, 1, 0, 1, 1),
        ],
    ),
    "listing_cohort_conversion": Example(
        listings=[{}, {}, {}, {}],
        sales=[
            make_sale("2025-04-10", 1),
            make_sale("2025-04-11", 1),
            make_sale("2025-01-09", 1),
        ],
        expected=[("North", "2025-01", 4, 3, 0.75, 1, 90.5)],
    ),
    "price_band_distribution": Example(
        sales=[
            {"close_price": price, "days_on_market": days}
            for price, days in ((99_999, 10), (1, 21), (100_000, -1), (9e9, 4), (0, 1))
        ],
        expected=[
            ("North", 0, 2, 0.5, 15.5),
            ("North", 100_000, 1, 0.75, None),
            ("North", 9 * 10**9, 1, 1, 4),
        ],
    ),
    "sold_above_below_list": Example(
        sales=[
            make_sale(None, price) for price in (400_000, 500_000, 550_000, 600_000, 0)
        ],
        expected=[("North", "NaT", 2, 1, 1, 0.5, 0.25, 1.05)],
    ),
    "mortgage_payment_by_city": Example(
        sales=[
            make_sale("2025-01-05", 450),
            make_sale("2025-02-05", 125_000),
            make_sale("2025-03-05", 1),
        ],
        rates={date(2025, 1, 2): 0, date(2025, 2, 6): 5, date(2025, 2, 13): 7},
        expected=[
            ("North", "Alder", "2025-01", 1, 0, 1),
            ("North", "Alder", "2025-02", 1, 6, 599.5505252),
            ("North", "Alder", "2025-03", 1, None, None),
        ],
    ),
    "market_rollup": Example(
        sales=[
            {"close_price": 100},
            {"close_price": 300, "city": None, "days_on_market": -5},
        ],
        expected=[
            ("city", "North", "Alder", None, "2025-03", 0, 1, 100, 22),
            ("county", "North", None, None, "2025-03", 0, 2, 200, 22),
            ("market", None, None, None, "2025-03", 0, 2, 200, 22),
            ("postal_code", "North", "Alder", "90001", "2025-03", 0, 1, 100, 22),
        ],
    ),
    "reconcile_listings_with_sales": Example(
        listings=[
            make_sale("2025-03-05 10:00:00", 1),
            make_sale(None, 1, mls_status=None),
            *(make_sale(None, price) for price in (2, 1, 1)),
        ],
        sales=[*[make_sale("2025-03-05", 1)] * 4, make_sale(None, 1, listing_key=6)],
        expected=[
            (2, "listing_not_closed", 2, 2, 1, 1),
            (3, "price_differs", 3, 3, 2, 1),
            (4, "date_differs", 4, 4, 1, 1),
            (5, "closed_without_sale", 5, None, 1, None),
            (6, "sale_without_listing", None, 5, None, 1),
        ],
    ),
    "price_map_grid": Example(
        sales=[
            {"longitude": -118.01},
            {"longitude": -118.02, "close_price": 100_000, "living_area": 0},
        ],
        expected=[
            (4, -473, 136, 2, 300_000, 500),
            (16, -1889, 544, 2, 300_000, 500),
            (64, -7554, 2176, 1, 100_000, None),
            (64, -7553, 2176, 1, 500_000, 500),
        ],
    ),
    "missing_coordinates_by_status": Example(
        listings=[
            {"mls_status": None},
            {"latitude": float("nan")},
            {"longitude": 118},
            {},
            {},
        ],
        expected=[("listing", None, 1, 0, 0, 0), ("listing", "Closed", 4, 1, 0.25, 1)],
    ),
    "market_figure_revisions": Example(
        sales=[
            make_sale("2025-01-05", 100, listing_key=1, exported_at=JANUARY),
            make_sale("2025-01-05", 201, listing_key=None, exported_at=FEBRUARY),
            make_sale("2025-01-05", 100, listing_key=1, exported_at=MARCH),
            make_sale("2025-02-05", 700, listing_key=2, exported_at=MARCH),
            make_sale("2025-01-05", 999, listing_key=1, exported_at=APRIL),
            make_sale("2025-01-05", 102, listing_key=1, exported_at=APRIL),
            make_sale("2025-02-05", None, listing_key=2, exported_at=APRIL),
        ],
        expected=[
            ("North", "2025-01", JANUARY, 1, 1, 1, 100),
            ("North", "2025-01", FEBRUARY, 2, 2, 1, 150),
            ("North", "2025-01", APRIL, 3, 2, 0, 152),
            ("North", "2025-02", MARCH, 1, 1, 1, 700),
            ("North", "2025-02", APRIL, 2, 0, -1, None),
        ],
    ),
    "stabilize_small_group_ratios": Example(
        sales=[
            *({"close_price": price} for price in (450_000, 500_000, 500_000)),
            *(
                {"close_price": price, "city": "Birch"}
                for price in (550_000, 4_450_000)
            ),
        ],
        shown="city = 'Birch'",
        expected=[
            ("Birch", "North", "90001", "Condominium", "2025-03", 2, 5, 1, 1, 6.1 / 6)
        ],
    ),
    "numeric_field_correlations": Example(
        sales=[
            {"close_price": price, "living_area": area}
            for price, area in ((1e200, 1), (2e200, 1), (2.5e200, None), (6e200, 4))
        ],
        shown="dataset = 'sold' AND field_a = 'close_price' AND field_b IN ('list_price', 'living_area', 'year_built')",
        expected=[
            ("sold", "close_price", "list_price", 4, None, None),
            ("sold", "close_price", "living_area", 3, 9 / 84**0.5, 0.75**0.5),
            ("sold", "close_price", "year_built", 0, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since query planning dominates runtime on small inputs."""
    root = tmp_path_factory.mktemp("examples")

    def run_query(name: str) -> list[tuple]:
        example = EXAMPLES[name]
        warehouse = write_warehouse(
            root / name,
            mls_sold=make_records(example.sales),
            mls_listings=make_records(example.listings),
            mortgage_rates=[
                {"observation_date": day, "rate_30yr_fixed": rate}
                for day, rate in example.rates.items()
            ],
        )
        return rows(QUERIES[name](spark, warehouse).filter(example.shown))

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    def to_approx_row(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value) if isinstance(value, int | float) else value
            for value in row
        )

    assert outcomes[name].result() == list(map(to_approx_row, EXAMPLES[name].expected))
