"""Test reports against hand-calculated results for a synthetic four-session dataset."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows
from tests.tables import append_rows
from tillsight.catalog import all_queries

# A Monday, the following Tuesday, and a Thursday two calendar months later.
MON = datetime(2014, 12, 8, 9)
TUE = datetime(2014, 12, 9, 9)
LATER = datetime(2015, 2, 5, 9)
BILLING_TEST_DATE = datetime(2012, 10, 1)
THIRD = Decimal("0.3333")
TWO_THIRDS = Decimal("0.6667")
HALF = Decimal("0.5")


def make_order_json(order_id: int, **fields) -> str:
    return json.dumps(
        {
            "order_id": order_id,
            "created_at": str(MON),
            "website_session_id": 1,
            "user_id": 7,
        }
        | fields
    )


TABLES = {
    "website_sessions": (
        "created_at utm_source utm_campaign device_type",
        (MON, "gsearch", "nonbrand", "desktop"),
        (MON, "gsearch", "nonbrand", "mobile"),
        (TUE, " GSearch", "nonbrand", "desktop"),
        (TUE, "NULL", "fe\u0302te", None),
    ),
    "website_pageviews": (
        "website_pageview_id website_session_id created_at pageview_url",
        (1, 1, MON, "/home"),
        (2, 1, MON.replace(minute=2), "/cart"),
        (2, 1, MON.replace(minute=2), "/cart"),
        (3, 2, MON, "/home"),
        (4, 3, TUE, "/home"),
        (5, 3, TUE, "/cart"),
        (70_000, 3, TUE.replace(second=30), "/shipping"),
        (7, 99, BILLING_TEST_DATE, "/billing"),
        (8, 98, BILLING_TEST_DATE, "/billing-2"),
    ),
    "shop_orders": (
        "created_at website_session_id user_id primary_product_id items_purchased price_usd cogs_usd",
        (MON, 1, 7, 1, 2, 50, 46),
        (MON, 99, None, 1, 1, 48, 20),
        (LATER, None, 7, 4, 1, 30, None),
    ),
    "order_items": (
        "order_id product_id created_at is_primary_item price_usd cogs_usd",
        (1, 1, MON, 1, 40, 38),
        (1, 2, TUE, 0, 10, 8),
        (2, 1, MON, 1, 48, 20),
    ),
    "order_item_refunds": (
        "order_item_id order_id refund_amount_usd",
        (1, 1, 5),
        (1, 1, 6),
        (9, 9, 1),
    ),
    "products": ("product_name", ("Otter",), ("Owl",)),
    "product_pages": ("product_id page_url", (1, "/home"), (1, "/home"), (2, "/cart")),
    "order_documents": (
        "doc",
        (
            make_order_json(
                1, primary_product_id=1, items_purchased=3, price_usd="50.0"
            ),
        ),
        (make_order_json(8),),
    ),
}

EXPECTED_RESULTS = {
    "order_lines_with_refunds": [
        (1, 1, "Otter", 5),
        (1, 1, "Otter", 6),
        (1, 2, "Owl", None),
        (2, 1, "Otter", None),
    ],
    "billing_views_with_orders": [
        (99, "/billing", 2, 48),
        (98, "/billing-2", None, None),
    ],
    "channel_net_margin": [
        (2014, 4, "gsearch_nonbrand", 1, "Otter", 1, 40, 38, 11, -9),
        (2014, 4, "gsearch_nonbrand", 2, "Owl", 1, 10, 8, 0, 2),
        (2014, 4, "unattributed", 1, "Otter", 1, 48, 20, 0, 28),
    ],
    "product_launch_impact": [
        (1, "before", MON.date(), 0, 0, 0, None, None),
        (1, "after", MON.date(), 4, 1, 50, Decimal("0.25"), Decimal("12.5")),
        (2, "before", TUE.date(), 2, 1, 50, HALF, 25),
        (2, "after", TUE.date(), 2, 0, 0, 0, 0),
    ],
    "discount_margin_impact": [(2014, 12, 1, 2, 1, 32, 27, 5, 1)],
    "cross_sell_attach_rates": [(1, 2, 1, 2, 0.5, 1.5)],
    "customer_net_value": [
        (7, 2, MON, LATER, "gsearch", "nonbrand", 80, 46, 2, 11, 23)
    ],
    "customer_cohort_retention": [
        (date(2014, 12, 1), 0, 1, 1, 50, 50, 1.0),
        (date(2014, 12, 1), 1, 1, 0, 0, 50, 0.0),
        (date(2014, 12, 1), 2, 1, 1, 30, 80, 1.0),
    ],
    "landing_page_bounce_trend": [(2014, 12, "/home", 3, 1, 1, THIRD, THIRD)],
    "channel_device_rollup": [
        (0, None, None, None, 4, 1, 50, Decimal("0.25")),
        (1, "2014-Q4", None, None, 4, 1, 50, Decimal("0.25")),
        (2, "2014-Q4", "gsearch_nonbrand", None, 2, 1, 50, HALF),
        (2, "2014-Q4", "other", None, 2, 0, 0, 0),
        (3, "2014-Q4", "gsearch_nonbrand", "desktop", 1, 1, 50, 1),
        (3, "2014-Q4", "gsearch_nonbrand", "mobile", 1, 0, 0, 0),
        (3, "2014-Q4", "other", "desktop", 1, 0, 0, 0),
        (3, "2014-Q4", "other", None, 1, 0, 0, 0),
    ],
    "cart_abandonment": [(MON.date(), "desktop", 2, 1, 0, 1, 0, HALF)],
    "page_transitions": [
        ("/home", "/cart", 2, 2, 2 / 3),
        ("/home", None, 1, 1, 1 / 3),
        ("/cart", "/shipping", 1, 1, 0.5),
        ("/cart", None, 1, 1, 0.5),
        *((url, None, 1, 1, 1.0) for url in ("/shipping", "/billing", "/billing-2")),
    ],
    "session_facts": [
        (1, MON, "gsearch_nonbrand", "desktop", 2, "/home", "/cart", 120, 1, 50),
        (2, MON, "gsearch_nonbrand", "mobile", 1, "/home", "/home", 0, 0, 0),
        (3, TUE, "other", "desktop", 3, "/home", "/shipping", 30, 0, 0),
        (4, TUE, "other", None, 0, None, None, None, 0, 0),
    ],
    "order_store_reconciliation": [
        (1, "different", ["cogs_usd", "items_purchased"]),
        (2, "only_table", []),
        (3, "only_table", []),
        (8, "only_documents", []),
    ],
    "misspelled_traffic_tags": [
        ("utm_source", " GSearch", "gsearch", 1, TUE, TUE),
        ("utm_source", "NULL", None, 1, TUE, TUE),
        ("utm_campaign", "fe\u0302te", "fête", 1, TUE, TUE),
    ],
    "channel_conversion_with_clean_tags": [(2014, 4, THIRD, None, None, None, 0)],
    "distinct_utm_sources": [("gsearch",), (" GSearch",), ("NULL",)],
    "session_count_by_source": [("gsearch", 2), (" GSearch", 1), ("NULL", 1)],
    "session_segment": [(1, MON, "gsearch", "nonbrand", None, "desktop")],
    "orders_for_products": [
        (1, MON, 1, 7, 1, 2, 50, 46),
        (2, MON, 99, None, 1, 1, 48, 20),
    ],
    "order_price_and_cost": [(3, 30, None)],
    "revenue_by_basket_size": [(2, 50), (1, 48)],
    "order_count_by_product": [(1, 2), (4, 1)],
    "product_margin_ranking": [((1,), 88, 58, 30), ((2,), 10, 8, 2)],
    "primary_item_per_order": [
        (1, 7, 1, 1, 1, 1, "Otter", "agrees"),
        (2, None, 1, 1, 3, 1, "Otter", "agrees"),
        (3, 7, 4, 0, None, None, None, "none"),
    ],
    "product_page_funnels": [
        (1, "Otter", 3, 2, 1, 0, 0, 1, 1, TWO_THIRDS, HALF, 0, None, THIRD),
        (2, "Owl", 2, 0, 1, 0, 0, 1, 0, 0, None, 0, None, HALF),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("worked")
    for table, (columns, *rows) in TABLES.items():
        append_rows(
            tmp_dir,
            table,
            [dict(zip(columns.split(), row, strict=True)) for row in rows],
        )
    return str(tmp_dir)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_result(spark, data_dir, name):
    assert_same_rows(all_queries()[name](spark, data_dir), EXPECTED_RESULTS[name])


def test_weekday_hour_traffic_includes_every_hour(spark, data_dir):
    profile = {
        row[:2]: row[2:]
        for row in all_queries()["weekday_hour_traffic"](spark, data_dir).collect()
    }
    assert (
        len(profile) == 168
        and profile[1, 9] == (2, 1, 2.0, HALF)
        and profile[2, 9] == (2, 0, 2.0, 0)
    )
    assert profile[1, 10] == (0, 0, 0.0, None) and profile[3, 9] == (0, 0, None, None)
