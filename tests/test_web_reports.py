"""Test traffic, funnel and navigation reports against hand-calculated results."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows
from tillsight.operators import funnels, navigation, queries, robots, tags, traffic
from tillsight.sources.tables import Shop


def test_multi_order_session_counts_once_unless_distinct_is_disabled(make):
    sessions = make.sessions("created_at", "2013-01-31 23:00", "2013-02-10")
    orders = make.orders(
        "website_session_id created_at price_usd",
        (1, "2013-02-01", 10),
        (1, "2013-02-02", 20),
    )
    no_orders_row = (2013, 2, 1, 0, 0, None, None)
    assert_same_rows(
        traffic.session_order_trend(sessions, orders),
        [(2013, 1, 1, 2, 2, 15, 30), no_orders_row],
    )
    assert_same_rows(
        traffic.session_order_trend(sessions, orders, distinct=False),
        [(2013, 1, 2, 2, 1, 15, 15), no_orders_row],
    )


def test_session_can_count_in_two_channels(make):
    sessions = make.sessions(
        "utm_campaign http_referer", ("brand", "https://a.example")
    )
    report = traffic.channel_conversion(sessions, make.orders("website_session_id", 1))
    assert_same_rows(report, [(2012, 3, None, None, 1, 1, None)])


def test_clickthrough_counts_reloads_but_not_duplicate_rows(make):
    views = make.views(
        "website_pageview_id website_session_id pageview_url",
        *[(1, 1, "/products")] * 2,
        (2, 2, "/products"),
        (3, 2, "/products"),
    )
    assert_same_rows(
        traffic.page_clickthrough(views, make.orders()),
        [(2012, 7, 2, 1, Decimal("0.5"), 0, 0)],
    )


def test_landing_funnel_ignores_step_order_and_allows_rates_above_one(make):
    views = make.journeys(
        ["/lander-1", "/home", "/shipping"],
        ["/shipping", "/cart", "/home", "/billing-2"],
        [],
    )
    report = funnels.funnel_counts_and_rates(
        funnels.funnel_session_flags(make.paid_sessions(1, 2, 3), views)
    )
    assert_same_rows(
        report.select(
            "segment",
            "sessions",
            "to_cart",
            "to_shipping",
            "to_billing",
            "cart_click_rt",
        ),
        [("saw_homepage", 2, 1, 2, 0, 2), ("wrong logic", 1, 0, 0, 0, None)],
    )


def test_pageview_flags_are_sorted_by_session_and_timestamp(make):
    views = make.views(
        "website_session_id created_at pageview_url",
        (3, "2012-07-01", "/home"),
        (1, "2012-07-03", "/cart"),
        (1, "2012-07-02", "/home"),
    )
    flagged_rows = funnels.funnel_pageview_flags(
        make.paid_sessions(1, 2, 3), views
    ).collect()
    assert [row[:3] for row in flagged_rows] == [
        (1, "/home", 1),
        (1, "/cart", 0),
        (2, None, 0),
        (3, "/home", 1),
    ]


def test_ordered_funnel_matches_sequential_scan_across_session_slices(make):
    steps = [["/a"], ["/b"], ["/c", "/c2"], ["/d"]]
    urls = ["/a", "/b", "/c", "/c2", "/d", "/other", None]
    rng = random.Random(3)
    # Generate long runs of the same URL so that a session's funnel steps span multiple slices.
    journeys = [
        [url for url in rng.choices(urls, k=9) for _ in range(rng.choice((1, 1, 30)))]
        for _ in range(80)
    ]

    def count_completed_steps(journey: list) -> int:
        completed = 0
        for url in journey:
            completed += completed < len(steps) and url in steps[completed]
        return completed

    expected = [
        (session_id, count_completed_steps(journey))
        for session_id, journey in enumerate(journeys, 1)
    ]
    assert_same_rows(
        funnels.steps_passed_in_order(make.journeys(*journeys), steps), expected
    )


@pytest.mark.parametrize("top", [3, 40, 1000])
def test_long_path_threshold_does_not_affect_ranking(spark, data_root, top):
    shop = Shop(spark, f"{data_root}/sf0.001")
    assert_same_rows(
        navigation.top_session_paths(shop.views, shop.orders, top, long_path=25),
        navigation.top_session_paths(shop.views, shop.orders, top),
    )


def test_search_terms_are_decoded_and_deduplicated_per_session(make):
    views = make.journeys(
        ["/search?q=S%C3%BC%C3%9F+Owl&page=2", "/search?q=süß owl ", None],
        ["/search?q=süß+owl", "/search?q=100%"],
    )
    report = navigation.site_search_terms(views, make.orders("website_session_id", 2))
    assert_same_rows(
        report, [("süß owl", 2, Decimal("0.5"), Decimal("0.5")), ("100%", 1, 1, 1)]
    )


def test_one_minute_window_spans_time_buckets_and_is_end_exclusive(make):
    start = datetime(2013, 5, 1, 9, 59, 30)
    offsets = {1: [0, 0, 59.999999], 2: [0, 30, 60], 3: [0, 600, 1200, 1800]}
    rows = [
        (session_id, start + timedelta(seconds=offset))
        for session_id in offsets
        for offset in offsets[session_id]
    ]
    report = robots.suspected_robot_sessions(
        make.views("website_session_id created_at", *rows), 4, 3
    )
    assert_same_rows(
        report.select("website_session_id", "pageviews", "peak_views_per_minute"),
        [(1, 3, 3), (3, 4, 1)],
    )


@pytest.mark.parametrize(
    "query, position",
    [
        (queries.channel_conversion, lambda row: row[:2]),
        (queries.session_order_trend, lambda row: row[:2]),
        (queries.product_revenue_margin, lambda row: row[:2]),
        (queries.product_refund_rates, lambda row: row[:2]),
        (queries.top_traffic_sources, lambda row: -row["number_of_sessions"]),
        (queries.session_count_by_source, lambda row: -row["count"]),
        (queries.product_margin_ranking, lambda row: -row["benefit"]),
    ],
)
def test_trends_and_rankings_are_sorted(spark, shops, query, position):
    sort_keys = [position(row) for row in query(spark, shops["sample"]).collect()]
    assert len(sort_keys) > 5 and sort_keys == sorted(sort_keys)


def test_campaign_tags_are_unicode_normalized(make):
    sessions = make.sessions("utm_campaign", "fête", "fe\u0302te", " FE\u0302TE", None)
    assert_same_rows(
        tags.with_clean_tags(sessions).groupBy("utm_campaign").count(),
        [("fête", 3), (None, 1)],
    )
