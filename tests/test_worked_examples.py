"""Test each report on a small dataset against manually calculated results."""

import json
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from lakewright import schemas
from lakewright.cli import queries
from tests.support import make_arrow_table, parse_timestamp, to_multiset


def at_hour(hours: float):
    return parse_timestamp("2024-03-01") + timedelta(hours=hours)


def march_date(day: int) -> date:
    return date(2024, 3, day)


def make_request(
    request_id: int, route: str, seats: int, status: str, request_hour: int
) -> tuple:
    return (
        request_id,
        "P",
        "WEB",
        *route.split("-"),
        march_date(20),
        seats,
        None,
        status,
        at_hour(request_hour),
        None,
    )


def make_video_row(
    region: str, video_id: str, trending_day: int, views: int, ingestion_day: int
) -> dict:
    channel, tags = {"a": ("One", '"X"| y'), "b": ("Two", "x|[none]")}[video_id]
    metadata = dict(
        channel_title=channel,
        tags=tags,
        category_id=1,
        publish_time="2024-02-28T10:00:00.000Z",
    )
    metrics = dict(
        views=views, likes=views // 10, ingested_at=at_hour(24 * (ingestion_day - 1))
    )
    return dict(
        region=region,
        video_id=video_id,
        trending_date=f"24.0{trending_day}.03",
        **metadata,
        **metrics,
    )


def make_category_json(*items: tuple) -> str:
    return json.dumps(
        {
            "items": [
                {"id": category_id, "snippet": {"title": title}}
                for category_id, title in items
            ]
        }
    )


NEW_YEARS_EVE = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)

TABLES = {
    # Request 1 is duplicated, 3 has an unknown destination, and 4 is rejected for a negative seat count.
    "booking_requests": [
        *[make_request(1, "A-B", 10, "CONFIRMED", 0)] * 2,
        make_request(2, "A-B", 30, "PENDING", 1),
        make_request(3, "A-Z", 5, "PENDING", 24),
        make_request(4, "A-B", -1, "PENDING", 0),
    ],
    # Request 2 has three consecutive errors, movement 31 has two versions, and request 9 is missing.
    "booking_movements": [
        (10, 1, at_hour(1), "QUOTED", None, False),
        (11, 1, at_hour(25), "CONFIRMED", None, False),
        *[(20 + step, 2, at_hour(2 + step), "SYNC", None, True) for step in range(3)],
        (23, 2, at_hour(32), "QUOTED", None, None),
        (30, 3, at_hour(24), None, None, False),
        (31, 4, at_hour(5), "SYNC", None, True),
        (31, 9, at_hour(6), "SYNC", None, False),
        (32, 1, None, "SYNC", None, False),
    ],
    "airports": [
        dict(iata="A", icao="a", name="Alpha", country="X"),
        dict(iata="B", icao="b", name="Beta", country="Y"),
        dict(iata="Z", name="Zeta"),
    ],
    "shop_territories": [(1, "North", "X", "Inner"), (2, "South", "X", "Inner")],
    "shop_subcategories": [(1, "Tents", 7)],
    "shop_products": [
        dict(
            productkey=1,
            productsubcategorykey=1,
            productname="Tent",
            productcost=6,
            productprice=10,
        ),
        dict(productkey=2, productname="Peg", productprice=Decimal("0.50")),
    ],
    "shop_customers": [
        dict(
            customerkey=1,
            firstname="Ann",
            birthdate=date(1979, 1, 1),
            annualincome="$49,999",
        ),
        dict(customerkey=2, birthdate=date(1970, 1, 1), annualincome=" 25000"),
        dict(customerkey=9, annualincome="lots"),
    ],
    # Customers 1-3 each buy a tent and two pegs; customer 1 buys the pegs a day later. Customer 4 buys only a tent.
    "shop_sales": [
        ("T1", NEW_YEARS_EVE, None, 1, 1, 1, 1, 1),
        *[
            (f"T{customer}", NEW_YEAR, None, 1, customer, 1, 1, 1)
            for customer in (2, 3, 4)
        ],
        *[
            (f"P{customer}", NEW_YEAR, None, 2, customer, 1, 1, 2)
            for customer in (1, 2, 3)
        ],
    ],
    "load_ledger": [
        ("Sales_1.csv", "sales", at_hour(0)),
        ("sales_1.csv", "SALES", at_hour(48)),
        ("sales_2.csv", "sales", at_hour(96)),
        ("products_1.csv", "sales", at_hour(24)),
        ("customers_1.csv", "customers", None),
    ],
    "inbox_files": [
        (
            "Territories_1.csv",
            "shop",
            at_hour(0),
            '\n "SalesTerritoryKey",country,region\n1,a,b',
        )
    ],
    # The trending data for 2 March is missing, and the data for 3 March arrived two days late.
    "video_statistics": [
        make_video_row("us", "a", 1, 100, 2),
        make_video_row("us", "b", 1, 50, 2),
        make_video_row("us", "a", 3, 300, 6),
        make_video_row(" DE", "a", 3, 10, 4),
    ],
    "category_documents": [
        *[
            (
                "US_x",
                at_hour(0),
                make_category_json(("1", "Film"), ("1", "Movie"), (None, None)),
            )
        ]
        * 2,
        ("US_x", at_hour(1), make_category_json(("1", "Film"))),
        ("US_x", at_hour(2), make_category_json(("1", "Cinema"))),
        ("US_x", at_hour(3), "{"),
    ],
}

NORTH_TERRITORY = (1, "North", "X", "Inner")
TENT = (1, "Tent", 10, "Tents", 7, *NORTH_TERRITORY, 10, 4)
PEG = (2, "Peg", 0.5, None, None, *NORTH_TERRITORY, 1, None)
TERRITORY_ROLLUP_LEVELS = [
    (3, "Inner", "X", "North"),
    (2, "Inner", "X", None),
    (1, "Inner", None, None),
    (0, None, None, None),
]

EXPECTED = {
    "booking_rule_report": [
        ("request", 1, "id_request", 5, 0, 0, 5),
        ("request", 2, "request_date", 5, 0, 0, 5),
        ("request", 3, "pos", 5, 0, 0, 5),
        ("request", 4, "seats", 5, 1, 1, 4),
        ("movement", 1, "id_request", 10, 0, 0, 10),
        ("movement", 2, "id_request_movement", 10, 0, 0, 10),
        ("movement", 3, "movement_date", 10, 1, 1, 9),
        ("airport", 1, "iata", 3, 0, 0, 3),
        ("airport", 2, "icao", 3, 1, 1, 2),
        ("airport", 3, "name", 3, 0, 0, 2),
        ("airport", 4, "country", 3, 1, 0, 2),
    ],
    "booking_join_losses": [
        (1, "A", "B", 2, 2, 1, 1, 4, "repeated_request"),
        (3, "A", "Z", 1, 1, 1, 0, 0, "unknown_destination"),
    ],
    "booking_orphan_movements": [
        (4, "request_rejected", 1, 1, at_hour(5), at_hour(5)),
        (9, "request_missing", 1, 0, at_hour(6), at_hour(6)),
    ],
    "booking_duplicate_keys": [
        ("request", "1", 2, 1, False),
        ("movement", "31", 2, 2, True),
    ],
    "booking_route_demand": [
        (march_date(1), "A", "B", 2, 40, 1, 10, 0.5),
        (march_date(1), "A", "Z", 1, 5, 0, 0, 0),
    ],
    "booking_country_flows": [("X", "Y", 2, 40, 1)],
    "booking_movement_transitions": [
        ("QUOTED", "CONFIRMED", 1, 1, 86_400, 86_400, 1),
        ("SYNC", "SYNC", 2, 1, 3600, 3600, 2 / 3),
        ("SYNC", "QUOTED", 1, 1, 28 * 3600, 28 * 3600, 1 / 3),
    ],
    "booking_response_times": [(march_date(1), "WEB", 3, 2, 1, 16 * 3600, 28 * 3600)],
    "booking_error_bursts": [(2, at_hour(2), 20, at_hour(4), 3, at_hour(32))],
    "booking_daily_backlog": [
        ("WEB", march_date(1), 2, 0, 2),
        ("WEB", march_date(2), 1, 1, 2),
    ],
    "inbox_header_drift": [
        ("Territories_1.csv", 2, "shop", "region", "country"),
        ("Territories_1.csv", 3, "shop", "country", "region"),
        ("Territories_1.csv", 4, "shop", "continent", None),
    ],
    "ledger_audit": [
        ("sales_1.csv", "sales", 2, 0, 0, at_hour(0), at_hour(48)),
        ("products_1.csv", "products", 1, 1, 0, at_hour(24), at_hour(24)),
        ("customers_1.csv", "customers", 1, 0, 1, None, None),
    ],
    "ledger_freshness": [
        ("sales", 2, 2, march_date(1), march_date(5), 3, 0),
        ("products", 1, 1, march_date(2), march_date(2), None, 3),
    ],
    "shop_sales_star": [
        ("T1", NEW_YEARS_EVE, 1, 1, "Ann", None, *TENT),
        *[
            (f"T{customer}", NEW_YEAR, 1, customer, None, None, *TENT)
            for customer in (2, 3, 4)
        ],
        ("P1", NEW_YEAR, 2, 1, "Ann", None, *PEG),
        *[
            (f"P{customer}", NEW_YEAR, 2, customer, None, None, *PEG)
            for customer in (2, 3)
        ],
    ],
    "shop_revenue_rollup": [
        *[(2023, *level, 1, 1, 1, 10) for level in TERRITORY_ROLLUP_LEVELS],
        *[(2024, *level, 6, 4, 9, 33) for level in TERRITORY_ROLLUP_LEVELS],
    ],
    "shop_calendar_revenue": [
        (1, NEW_YEARS_EVE, 1, 10, 10, 10),
        (1, NEW_YEAR, 6, 33, 43, 33),
        *[(2, day, 0, 0, 0, 0) for day in (NEW_YEARS_EVE, NEW_YEAR)],
    ],
    "shop_category_growth": [
        (7, date(2023, 12, 1), 10, None, None, None, None),
        (7, NEW_YEAR, 30, 10, None, 3, None),
        (None, NEW_YEAR, 3, None, None, None, None),
    ],
    "shop_top_products": [
        (2023, 1, 1, 1, "Tent", 1, 10, 1),
        (2024, 1, 1, 1, "Tent", 3, 30, 30 / 33),
        (2024, 1, 2, 2, "Peg", 6, 3, 3 / 33),
    ],
    "shop_customer_value": [
        (1, 0, 2, 11, 1, 4, 2),
        *[(customer, 0, 1, 11, 1, 1, 2) for customer in (2, 3)],
        (4, 0, 1, 10, 1, 1, 1),
    ],
    "shop_cohort_retention": [
        (date(2023, 12, 1), 0, 1, 1, 1, 1),
        (date(2023, 12, 1), 1, 1, 1, 2, 1),
        (NEW_YEAR, 0, 3, 3, 7, 1),
    ],
    "shop_revenue_by_demographics": [
        (25_000, None, 1970, 2, 2, 4, 22),
        (None, None, None, 1, 0, 0, 0),
    ],
    "shop_product_pairs": [(1, 2, 3, 4, 3, 0.75, 1, 1)],
    "category_document_audit": [
        ("US_x", at_hour(0), "us", 2, "ok", 3, 1, 1, 1),
        *[("US_x", at_hour(hours), "us", 1, "ok", 1, 0, 0, 0) for hours in (1, 2)],
        ("US_x", at_hour(3), "us", 1, "invalid_json", 0, 0, 0, 0),
    ],
    "category_title_history": [
        ("us", "1", at_hour(0), "Film", at_hour(1), at_hour(2), 2),
        ("us", "1", at_hour(2), "Cinema", at_hour(2), None, 1),
    ],
    "video_delivery_gaps": [
        ("us", march_date(1), 2, 1, at_hour(24), 0, "ok"),
        ("us", march_date(2), 0, 0, None, None, "missing"),
        ("us", march_date(3), 1, 1, at_hour(120), 2, "late"),
        *[
            (region, march_date(day), 0, 0, None, None, "missing")
            for region in ("ca", "gb")
            for day in (1, 2, 3)
        ],
    ],
    "video_category_join": [
        ("us", "a", "24.01.03", None, "One", 1, "Cinema", 100, 10, None),
        ("us", "b", "24.01.03", None, "Two", 1, "Cinema", 50, 5, None),
        ("us", "a", "24.03.03", None, "One", 1, "Cinema", 300, 30, None),
    ],
    "video_category_engagement": [("us", 1, "Cinema", 2, 350, 35, 0, 175, 0.1)],
    "video_top_channels": [
        ("us", march_date(1), 1, "One", 2, 1, 300),
        ("us", march_date(1), 2, "Two", 1, 1, 50),
    ],
    "video_trending_streaks": [
        ("us", "a", 1, march_date(1), march_date(1), 1, 100, None),
        ("us", "a", 2, march_date(3), march_date(3), 1, 300, 1),
        ("us", "b", 1, march_date(1), march_date(1), 1, 50, None),
    ],
    "video_view_growth": [
        ("us", "a", march_date(1), 100, None, None, None),
        ("us", "a", march_date(3), 300, march_date(1), 200, 100),
        ("us", "b", march_date(1), 50, None, None, None),
    ],
    "video_tag_performance": [
        ("us", "x", 2, 350, 175, "a"),
        ("us", "y", 1, 300, 300, "a"),
    ],
    "video_publish_slots": [("us", 3, 10, 2, 2, 175)],
    "video_region_spread": [("de", "us", 1, 0.5, 0, 1, 0, -2)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], rows), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    assert to_multiset(queries()[name](spark, data_dir)) == Counter(EXPECTED[name])
