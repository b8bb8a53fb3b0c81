"""Session-level aggregations shared by the web reports.

Orders and pageviews are aggregated to one row per session before they are joined to sessions. High-volume
bot or reseller sessions are therefore partially aggregated within each task and never become hot join keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    max_by,
    min_by,
    shiftright,
    size,
)

from tillsight.functions.arithmetic import money_sum, zero_if_null
from tillsight.functions.labels import channel
from tillsight.functions.times import seconds_between
from tillsight.plans.shares import aggregate_by_key
from tillsight.sources.schemas import SESSION_ID, URL, VIEW_ID

EVENT_KEY = (SESSION_ID, "order_id")


def orders_per_session(orders: DataFrame) -> DataFrame:
    """Compute ``orders`` and ``revenue`` for each session with orders. Revenue is null if no order has a price."""
    return (
        orders.filter(col(SESSION_ID).isNotNull())
        .groupBy(SESSION_ID)
        .agg(count("*").alias("orders"), money_sum("price_usd").alias("revenue"))
    )


def with_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``orders`` (0 if none) and ``revenue`` to each session, regardless of when the orders were placed."""
    return sessions.join(orders_per_session(orders), SESSION_ID, "left").withColumn(
        "orders", zero_if_null("orders")
    )


def session_and_order_counts() -> list[Column]:
    """Return the ``sessions`` and ``orders`` aggregate expressions for the output of ``with_orders``."""
    return [count("*").alias("sessions"), F.sum("orders").alias("orders")]


def duplicate_views(views: DataFrame) -> DataFrame:
    """Return duplicated pageviews with their session ID and number of extra rows (``surplus``)."""
    view_keys = views.select(SESSION_ID, VIEW_ID)
    return aggregate_by_key(
        view_keys, view_keys.columns, (count("*") - 1).alias("surplus")
    ).filter(col("surplus") > 0)


def session_facts(
    sessions: DataFrame, views: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each session's channel, pageview count, landing and exit pages, duration, orders and revenue.

    Landing and exit pages are determined by pageview ID order, and duration by pageview timestamps.
    Duplicate pageviews are counted once.
    """
    # Bucket by ID range: duplicates share a bucket, and the bucket width bounds the size of the deduplication set.
    bucket_stats = views.groupBy(SESSION_ID, shiftright(VIEW_ID, 16).alias("run")).agg(
        size(collect_set(VIEW_ID)).alias("pageviews"),
        min_by(URL, VIEW_ID).alias("landing_page"),
        max_by(URL, VIEW_ID).alias("exit_page"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    pageview_stats = bucket_stats.groupBy(SESSION_ID).agg(
        F.sum("pageviews").alias("pageviews"),
        min_by("landing_page", "run").alias("landing_page"),
        max_by("exit_page", "run").alias("exit_page"),
        seconds_between(F.min("first_at"), F.max("last_at")).alias("duration_seconds"),
    )
    enriched_sessions = (
        sessions.select(SESSION_ID, "created_at", channel(), "device_type")
        .join(pageview_stats, SESSION_ID, "left")
        .withColumn("pageviews", zero_if_null("pageviews"))
    )
    return with_orders(enriched_sessions, orders).withColumn(
        "revenue", zero_if_null("revenue")
    )


def session_events(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Union session starts and web orders into one event feed for jobs that may receive them out of order.

    Session starts have a null ``order_id``, so ``EVENT_KEY`` uniquely identifies an event.
    """
    session_starts = sessions.select(SESSION_ID, "created_at", "utm_source")
    web_orders = orders.filter(col(SESSION_ID).isNotNull()).select(
        SESSION_ID, "created_at", "order_id", "price_usd"
    )
    return session_starts.unionByName(web_orders, allowMissingColumns=True)
