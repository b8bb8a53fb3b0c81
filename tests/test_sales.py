"""Tests for the sales, refund, cross-sell and customer reports against hand-computed results."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.comparison import assert_same_rows
from tillsight.definitions import Discount
from tillsight.operators import cross_sell, customers, quality, queries, refunds, sales
from tillsight.sinks.staging import register_temp_view


def test_unsold_product_has_null_revenue_and_totals_include_unlisted_products(make):
    items = make.items(
        "product_id price_usd cogs_usd",
        (1, 50, 20),
        (1, 50, None),
        (9, 10, 4),
        (None, 1, 1),
    )
    report = sales.product_revenue_margin(items, {1: "otter", 2: "owl"})
    assert report.columns[2:6] == ["otter_rev", "otter_marg", "owl_rev", "owl_marg"]
    assert_same_rows(report, [(2012, 7, 100, 30, None, None, 111, 36)])


def test_discount_applies_strictly_above_threshold_without_rounding(make):
    orders = make.orders("price_usd", "48.00", "48.01", None)
    assert_same_rows(
        sales.discounted_prices(orders).select("finalprice"),
        [(48,), (Decimal("43.209"),), (None,)],
    )
    custom_discount_prices = sales.discounted_prices(
        orders, Discount(Decimal("10"), Decimal("0.875"))
    )
    assert_same_rows(
        custom_discount_prices.select("finalprice"),
        [(42,), (Decimal("42.00875"),), (None,)],
    )


def test_trailing_revenue_window_uses_calendar_days(make):
    items = make.items(
        "product_id created_at price_usd",
        (1, "2013-01-01", 10),
        (1, "2013-01-03", 5),
        (2, "2013-01-04", None),
    )
    assert_same_rows(
        sales.daily_sales_trend(items, trailing_days=(2,)),
        [
            (1, date(2013, 1, 1), 1, 10, 10, 10),
            (1, date(2013, 1, 2), 0, 0, 10, 10),
            (1, date(2013, 1, 3), 1, 5, 5, 15),
            (1, date(2013, 1, 4), 0, 0, 5, 15),
            (2, date(2013, 1, 4), 1, 0, 0, 0),
        ],
    )


def test_item_refunded_twice_counts_twice_in_product_rates_and_once_year_over_year(
    make,
):
    items = make.items(
        "product_id created_at",
        (1, "2013-12-30"),
        (1, "2013-12-01"),
        (1, "2013-12-30 00:00:01"),
    )
    item_refunds = make.refunds("order_item_id refund_amount_usd", (1, 5), (1, None))
    assert_same_rows(
        refunds.product_refund_rates(items, item_refunds, product_ids=(1, 4)),
        [(2013, 12, 3, Decimal("0.6667"), 0, None)],
    )
    assert_same_rows(
        refunds.refund_rate_year_over_year(items, item_refunds),
        [(1, 2013, 12, 3, 1, 5, 1 / 3, None)],
    )


def test_refund_rates_merge_windows_in_same_month_unless_per_window(make):
    items = make.items(
        "product_id created_at", (1, "2013-06-05"), (1, "2013-06-15"), (1, "2013-06-25")
    )
    windows = [
        ("2013-06-01", "2013-06-10"),
        ("2013-06-11", "2013-06-20"),
        ("2013-06-21", "2013-06-30"),
    ]
    args = (items, make.refunds("order_item_id", 1), windows, [1])
    assert_same_rows(
        refunds.product_refund_rates(*args), [(2013, 6, 3, Decimal("0.3333"))]
    )
    assert_same_rows(
        refunds.product_refund_rates(*args, per_window=True),
        [(2013, 6, 1, 1), (2013, 6, 1, 0)],
    )


def test_order_with_two_cross_sells_counts_twice_unless_distinct_orders(make):
    orders = make.orders(
        "created_at primary_product_id", ("2014-12-05 00:00:01", 1), ("2014-12-05", 1)
    )
    items = make.items(
        "order_id product_id is_primary_item",
        (1, 1, 1),
        (1, 2, 0),
        (1, 3, 0),
        (1, 3, None),
        (2, 2, 0),
    )
    half = Decimal("0.5")
    assert_same_rows(
        cross_sell.cross_sell_matrix(orders, items, product_ids=(2, 3)),
        [(1, 2, 1, 1, half, half)],
    )
    assert_same_rows(
        cross_sell.cross_sell_matrix(
            orders, items, product_ids=(2, 3), distinct_orders=True
        ),
        [(1, 1, 1, 1, 1, 1)],
    )


def test_cross_sell_matrix_counts_match_staged_pairs(spark, shops):
    register_temp_view(
        queries.cross_sell_pairs(spark, shops["awkward"]), "staged_pairs"
    )
    statement = "SELECT primary_product_id, count(*), count_if(cross_sell_product_id = 1) FROM staged_pairs GROUP BY 1"
    matrix = queries.cross_sell_matrix(spark, shops["awkward"])
    assert_same_rows(
        matrix.select("primary_product_id", "total_orders", "_xsold_p1"),
        spark.sql(statement),
    )


def test_frequent_product_sets_use_inclusive_min_support_and_handle_large_baskets(make):
    baskets = (
        [[1, 2, 3]] * 6
        + [[4, 5]] * 5
        + [[1, 1, None]] * 88
        + [list(range(1, 500))]
        + [[None]] * 9
    )
    items = make.items(
        "order_id product_id",
        *((order, id_) for order, basket in enumerate(baskets) for id_ in basket)
    )
    itemsets = cross_sell.frequent_product_sets(items, min_support=Fraction(7, 100))
    assert_same_rows(
        itemsets,
        [(ids, len(ids), 7, 0.07) for ids in ([1, 2], [1, 3], [2, 3], [1, 2, 3])],
    )


def test_high_value_thresholds_are_strict_and_refund_items_can_be_counted(make):
    orders = make.orders(
        "user_id items_purchased price_usd", (5, 1, 90), (6, 2, "90.01"), (6, 1, None)
    )
    item_refunds = make.refunds(
        "order_item_refund_id order_id refund_amount_usd",
        (7, 1, 25),
        (9, 1, 25),
        (11, 2, 40),
    )
    purchase = ("purchase", 6, 3, Decimal("90.01"), Decimal("90.01"))
    assert_same_rows(
        customers.high_value_customers(orders, item_refunds),
        [purchase, ("refund", 5, 16, 50, 25)],
    )
    assert_same_rows(
        customers.high_value_customers(orders, item_refunds, refund_items="count"),
        [purchase, ("refund", 5, 2, 50, 25)],
    )
    with pytest.raises(ValueError, match="refund_items"):
        customers.high_value_customers(orders, item_refunds, refund_items="mean")


def test_tied_customers_get_equal_rfm_scores(make):
    orders = make.orders(
        "user_id price_usd", (1, 10), (2, 10), (3, 10), (4, 20), (5, 30), (None, 99)
    )
    scores = customers.customer_rfm_scores(orders).select(
        "user_id", "r_score", "f_score", "m_score"
    )
    assert_same_rows(
        scores, [(1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 1, 1), (4, 1, 1, 4), (5, 1, 1, 5)]
    )


def test_reorder_rates_count_only_orders_observed_for_full_horizon(make):
    orders = make.orders(
        "user_id created_at",
        (1, "2013-01-01"),
        (1, "2013-01-31 23:00"),
        (2, "2013-01-02"),
        (None, "2013-02-10"),
    )
    assert_same_rows(
        customers.reorder_rates(orders, horizons=(29, 30, 90)),
        [(None, 3, 0, Decimal("0.5"), None)],
    )


def test_identical_orders_are_duplicates_unless_user_id_is_null(make):
    orders = make.orders(
        "user_id price_usd", (1, 10), (1, 10), (1, 10), (1, 11), (None, 10), (None, 10)
    )
    assert_same_rows(
        quality.duplicate_orders(orders).select("order_id", "duplicate_of"),
        [(2, 1), (3, 1)],
    )
