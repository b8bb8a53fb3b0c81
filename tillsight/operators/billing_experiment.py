"""Billing page A/B test: revenue per session for each variant and the value of the lift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillsight.definitions import BILLING_TEST, BillingTest
from tillsight.functions.arithmetic import MONEY, money_per, money_sum, ratio
from tillsight.functions.times import created_in_range
from tillsight.operators.sessions import with_orders
from tillsight.plans.joins import left_join_many
from tillsight.plans.lineage import materialize
from tillsight.sources.schemas import SESSION_ID, URL

VERSION_COLUMN = "billing_version_seen"


def filter_test_views(views: DataFrame, test: BillingTest) -> DataFrame:
    """Return views of either billing page during the test period."""
    return views.filter(
        col(URL).isin(*test.pages)
        & created_in_range(after=test.after, before=test.before)
    )


def billing_views_with_orders(
    views: DataFrame, orders: DataFrame, test: BillingTest = BILLING_TEST
) -> DataFrame:
    """Left join the test's billing views to orders by session, giving one row per view and order."""
    test_views = filter_test_views(views, test).select(
        SESSION_ID, col(URL).alias(VERSION_COLUMN)
    )
    return left_join_many(
        test_views,
        orders.select(SESSION_ID, "order_id", "price_usd"),
        SESSION_ID,
        nullable=False,
    )


def _revenue_by_version(
    views: DataFrame, orders: DataFrame, test: BillingTest
) -> DataFrame:
    """Aggregate sessions, revenue and view-weighted revenue per billing page."""
    view_counts = (
        filter_test_views(views, test)
        .groupBy(SESSION_ID, col(URL).alias(VERSION_COLUMN))
        .agg(count("*").alias("views"))
    )
    return (
        with_orders(view_counts, orders)
        .groupBy(VERSION_COLUMN)
        .agg(
            count("*").alias("sessions"),
            money_sum("revenue").alias("revenue"),
            money_sum(col("revenue") * col("views")).alias("revenue_by_view"),
        )
    )


def billing_test_revenue(
    views: DataFrame, orders: DataFrame, test: BillingTest = BILLING_TEST
) -> DataFrame:
    """Compute two revenue-per-session metrics per billing page. A session that saw both pages counts for both.

    ``revenue_per_billing_page_seen`` counts a session's orders once per view, so reloads inflate it;
    ``revenue_per_session`` counts them once.
    """
    return _revenue_by_version(views, orders, test).select(
        VERSION_COLUMN,
        "sessions",
        money_per("revenue_by_view", "sessions").alias("revenue_per_billing_page_seen"),
        money_per("revenue", "sessions").alias("revenue_per_session"),
    )


def billing_view_count(
    views: DataFrame, test: BillingTest = BILLING_TEST, dedupe_views: bool = False
) -> DataFrame:
    """Return one row with the number of billing page views in the test's valuation month.

    With ``dedupe_views``, views are deduplicated by session and page.
    """
    month_views = views.filter(
        col(URL).isin(*test.pages)
        & created_in_range(start=test.month_start, end=test.month_end)
    )
    views_to_count = (
        month_views.select(SESSION_ID, URL).distinct() if dedupe_views else month_views
    )
    return views_to_count.agg(count("*").alias("billing_sessions_past_month"))


def _prefilter_views(views: DataFrame, test: BillingTest) -> DataFrame:
    """Materialize billing page views in the test period or valuation month so both share a single scan."""
    in_either_period = created_in_range(
        after=test.after, before=test.before
    ) | created_in_range(start=test.month_start, end=test.month_end)
    return materialize(
        views.filter(col(URL).isin(*test.pages) & in_either_period).select(
            SESSION_ID, URL, "created_at"
        )
    )


def billing_test_value(
    views: DataFrame,
    orders: DataFrame,
    test: BillingTest = BILLING_TEST,
    dedupe_views: bool = False,
) -> DataFrame:
    """Return one row with the test's value: lift in revenue per session, to the cent, times monthly billing traffic.

    With ``dedupe_views``, reloads inflate neither the revenue nor the traffic.
    """
    views = _prefilter_views(views, test)
    revenue_per_session = ratio(
        "revenue" if dedupe_views else "revenue_by_view", "sessions", MONEY
    )
    return (
        _revenue_by_version(views, orders, test)
        .agg(
            F.max(when(col(VERSION_COLUMN) == test.control, revenue_per_session)).alias(
                "control_revenue"
            ),
            F.max(
                when(col(VERSION_COLUMN) == test.treatment, revenue_per_session)
            ).alias("treatment_revenue"),
        )
        .withColumn(
            "lift", (col("treatment_revenue") - col("control_revenue")).cast(MONEY)
        )
        .withColumn(
            "billing_sessions_past_month",
            billing_view_count(views, test, dedupe_views).scalar(),
        )
        .withColumn(
            "test_value", (col("lift") * col("billing_sessions_past_month")).cast(MONEY)
        )
    )
