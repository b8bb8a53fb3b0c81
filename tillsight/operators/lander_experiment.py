"""Landing page A/B test: conversion per variant and the incremental value of the treatment.

The test's start and the last control session are derived from the pageview log with scalar subqueries, so
no ids have to be copied manually between steps.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, lit, min_by, when

from tillsight.definitions import LANDER_TEST, LanderTest
from tillsight.functions.arithmetic import (
    MONEY,
    MONEY_PER_UNIT,
    RATE,
    money_per,
    money_sum_or_zero,
    ratio,
)
from tillsight.functions.labels import step_number, matches_traffic_segment
from tillsight.functions.times import created_in_range
from tillsight.operators.sessions import session_and_order_counts, with_orders
from tillsight.plans.joins import left_join_many
from tillsight.plans.lineage import materialize
from tillsight.plans.pruning import within_id_range
from tillsight.sources.schemas import SESSION_ID, URL, VIEW_ID


def _traffic_before(sessions: DataFrame, test: LanderTest, before: str) -> DataFrame:
    return sessions.filter(
        matches_traffic_segment(test.traffic) & created_in_range(before=before)
    ).select(SESSION_ID)


def filter_test_sessions(sessions: DataFrame, test: LanderTest) -> DataFrame:
    """Return sessions in the test's traffic segment that started during the test period."""
    return sessions.filter(
        matches_traffic_segment(test.traffic)
        & created_in_range(after=test.after, before=test.before)
    )


def first_test_pageview(views: DataFrame, test: LanderTest = LANDER_TEST) -> DataFrame:
    """Return one row with the treatment page's first view id, which marks the test's start, or null if there is none."""
    return views.filter(col(URL) == test.treatment).agg(
        F.min(VIEW_ID).alias("first_test_pv")
    )


def _start_pageview_id(views: DataFrame, test: LanderTest) -> Column:
    configured_id = test.first_pageview_id
    return (
        first_test_pageview(views, test).scalar()
        if configured_id is None
        else lit(configured_id).cast("bigint")
    )


def _first_views(sessions: DataFrame, views: DataFrame, test: LanderTest) -> DataFrame:
    """Return each test session's first view since the test started and its variant number (null for other pages)."""
    test_sessions = _traffic_before(sessions, test, test.before)
    # Encoding the URL as a number lets Spark use hash aggregation instead of sort aggregation.
    page_number = step_number([page] for page in test.pages)
    return (
        within_id_range(views, test_sessions, SESSION_ID)
        .filter(col(VIEW_ID) >= _start_pageview_id(views, test))
        .groupBy(SESSION_ID)
        .agg(
            F.min(VIEW_ID).alias("min_pageview_id"),
            min_by(page_number, VIEW_ID).alias("page_number"),
        )
        .join(test_sessions, SESSION_ID)
    )


def session_first_pageview(
    sessions: DataFrame, views: DataFrame, test: LanderTest = LANDER_TEST
) -> DataFrame:
    """Return each test session's minimum view id since the test started."""
    return _first_views(sessions, views, test).drop("page_number")


def session_landing_pages(
    sessions: DataFrame, views: DataFrame, test: LanderTest = LANDER_TEST
) -> DataFrame:
    """Return test sessions whose first view since the test started is either variant, with that landing page."""
    landing_page = element_at(lit(list(test.pages)), col("page_number"))
    return (
        _first_views(sessions, views, test)
        .filter(col("page_number").isNotNull())
        .select(SESSION_ID, "min_pageview_id", landing_page.alias("landing_page"))
    )


def landing_sessions_with_orders(
    sessions: DataFrame,
    views: DataFrame,
    orders: DataFrame,
    test: LanderTest = LANDER_TEST,
) -> DataFrame:
    """Left join test sessions and their landing pages to orders. Sessions without orders get a null order."""
    landing_sessions = materialize(session_landing_pages(sessions, views, test))
    return left_join_many(
        landing_sessions,
        orders.select(SESSION_ID, "order_id"),
        SESSION_ID,
        nullable=False,
    )


def landing_page_conversion(
    sessions: DataFrame,
    views: DataFrame,
    orders: DataFrame,
    test: LanderTest = LANDER_TEST,
) -> DataFrame:
    """Compute sessions, orders and conversion rate per landing page during the test."""
    return (
        with_orders(session_landing_pages(sessions, views, test), orders)
        .groupBy("landing_page")
        .agg(*session_and_order_counts())
        .withColumn("conv_rate", ratio("orders", "sessions"))
    )


def last_control_session(
    sessions: DataFrame, views: DataFrame, test: LanderTest = LANDER_TEST
) -> DataFrame:
    """Return one row with the traffic segment's last session id to view the control page, marking its retirement."""
    eligible_sessions = _traffic_before(sessions, test, test.valued_before)
    control_views = within_id_range(
        views.filter(col(URL) == test.control), eligible_sessions, SESSION_ID
    )
    return eligible_sessions.join(
        control_views.select(SESSION_ID).distinct(), SESSION_ID
    ).agg(F.max(SESSION_ID).alias("most_recent_gsearch_nonbrand_home_pageview"))


def _last_control_session_id(
    sessions: DataFrame, views: DataFrame, test: LanderTest
) -> Column:
    configured_id = test.last_control_session_id
    return (
        last_control_session(sessions, views, test).scalar()
        if configured_id is None
        else lit(configured_id).cast("bigint")
    )


def sessions_since_test(
    sessions: DataFrame, views: DataFrame, test: LanderTest = LANDER_TEST
) -> DataFrame:
    """Return one row with the number of sessions in the traffic segment after the last control session."""
    return (
        _traffic_before(sessions, test, test.valued_before)
        .filter(col(SESSION_ID) > _last_control_session_id(sessions, views, test))
        .agg(count("*").alias("sessions_since_test"))
    )


def _prefilter_inputs(
    sessions: DataFrame, views: DataFrame, test: LanderTest
) -> tuple[DataFrame, DataFrame, LanderTest]:
    """Return the relevant sessions and views, materialized for reuse, and the test with its first view id resolved.

    A single scan keeps all views in the test sessions' id range, control views in the whole traffic segment's
    id range and, if the start is not configured, all treatment views, since the first may belong to any session.
    """
    session_filter = matches_traffic_segment(test.traffic) & (
        created_in_range(before=test.before)
        | created_in_range(before=test.valued_before)
    )
    filtered_sessions = materialize(
        sessions.filter(session_filter).select(
            SESSION_ID, "created_at", "utm_source", "utm_campaign"
        )
    )
    session_id = col(SESSION_ID)
    test_session_id = when(created_in_range(before=test.before), col(SESSION_ID))
    min_test_id, max_test_id, min_id, max_id = filtered_sessions.agg(
        F.min(test_session_id),
        F.max(test_session_id),
        F.min(session_id),
        F.max(session_id),
    ).first()
    view_filter = session_id.between(min_test_id, max_test_id) | (
        (col(URL) == test.control) & session_id.between(min_id, max_id)
    )
    if test.first_pageview_id is None:
        view_filter |= col(URL) == test.treatment
    filtered_views = materialize(
        views.filter(view_filter).select(SESSION_ID, VIEW_ID, URL)
    )
    [(start_id,)] = (
        views.sparkSession.range(1, numPartitions=1)
        .select(_start_pageview_id(filtered_views, test))
        .collect()
    )
    return filtered_sessions, filtered_views, replace(test, first_pageview_id=start_id)


def _metric_for_page(page: str, metric: str) -> Column:
    """Build an aggregate expression that selects one landing page's metric from input with one row per page."""
    return F.max(when(col("landing_page") == page, col(metric)))


def lander_test_value(
    sessions: DataFrame,
    views: DataFrame,
    orders: DataFrame,
    test: LanderTest = LANDER_TEST,
) -> DataFrame:
    """Return one row with incremental orders: the conversion lift times the sessions since the control was retired."""
    sessions, views, test = _prefilter_inputs(sessions, views, test)
    incremental_orders = (col("lift") * col("sessions_since_test")).cast(
        "decimal(24,4)"
    )
    return (
        landing_page_conversion(sessions, views, orders, test)
        .agg(
            _metric_for_page(test.control, "conv_rate").alias("control_rate"),
            _metric_for_page(test.treatment, "conv_rate").alias("treatment_rate"),
        )
        .select(
            _start_pageview_id(views, test).alias("first_test_pv"),
            "control_rate",
            "treatment_rate",
            (col("treatment_rate") - col("control_rate")).cast(RATE).alias("lift"),
            _last_control_session_id(sessions, views, test).alias(
                "last_control_session_id"
            ),
            sessions_since_test(sessions, views, test)
            .scalar()
            .alias("sessions_since_test"),
        )
        .withColumn("incremental_orders", incremental_orders)
        .withColumn(
            "incremental_orders_per_month",
            (incremental_orders / test.months).cast("decimal(26,6)"),
        )
    )


def lander_test_revenue(
    sessions: DataFrame,
    views: DataFrame,
    orders: DataFrame,
    test: LanderTest = LANDER_TEST,
) -> DataFrame:
    """Return one row with incremental revenue, like ``lander_test_value`` but using the lift in revenue per session.

    A page that generates more but smaller orders scores worse on this metric than on conversion rate.
    """
    return (
        with_orders(session_landing_pages(sessions, views, test), orders)
        .groupBy("landing_page")
        .agg(money_per(money_sum_or_zero("revenue"), count("*")).alias("revenue"))
        .agg(
            _metric_for_page(test.control, "revenue").alias("control_revenue"),
            _metric_for_page(test.treatment, "revenue").alias("treatment_revenue"),
        )
        .withColumn(
            "lift",
            (col("treatment_revenue") - col("control_revenue")).cast(MONEY_PER_UNIT),
        )
        .withColumn(
            "sessions_since_test", sessions_since_test(sessions, views, test).scalar()
        )
        .withColumn(
            "incremental_revenue",
            (col("lift") * col("sessions_since_test")).cast(MONEY),
        )
    )
