"""Traffic source and conversion reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    grouping_id,
    hour,
    lit,
    min_by,
    pmod,
    quarter,
    sequence,
    trunc,
    try_divide,
    weekday,
    when,
    year,
)

from tillsight.definitions import PRODUCT_LIST
from tillsight.functions.arithmetic import (
    money_per,
    money_sum,
    money_sum_or_zero,
    zero_if_null,
    ratio,
)
from tillsight.functions.labels import channel, marketing_channels
from tillsight.functions.times import created_in_range, date_of, period_keys
from tillsight.operators.sessions import session_and_order_counts, with_orders
from tillsight.sources.schemas import SESSION_ID, URL, VIEW_ID


def top_traffic_sources(
    sessions: DataFrame, before: str | None = "2012-04-12"
) -> DataFrame:
    """Count sessions before a cutoff date by source, campaign and referer, in descending order of count."""
    source_cols = ["utm_source", "utm_campaign", "http_referer"]
    return (
        sessions.filter(created_in_range(before=before))
        .groupBy(*source_cols)
        .agg(F.count("*").alias("number_of_sessions"))
        .orderBy(desc("number_of_sessions"), *source_cols)
    )


def _session_order_pair_count() -> Column:
    """Return a session's number of session-order pairs: one per order, or one if it has no orders."""
    return greatest("orders", lit(1))


def monthly_traffic(
    sessions: DataFrame, orders: DataFrame, channels: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate sessions, session-order pairs, orders and revenue by session month, plus pairs and orders per channel.

    The conversion and trend reports both roll this up. When run alone, each computes only the columns it uses.
    """
    channels = channels or marketing_channels()
    month = trunc(date_of(), "month").alias("month_start")
    flagged = sessions.select(
        SESSION_ID,
        month,
        *(condition.alias(name) for name, condition in channels.items()),
    )
    channel_aggs = [
        F.sum(when(col(name), count)).alias(f"{name}_{suffix}")
        for name in channels
        for suffix, count in (
            ("pairs", _session_order_pair_count()),
            ("orders", col("orders")),
        )
    ]
    return (
        with_orders(flagged, orders)
        .groupBy("month_start")
        .agg(
            *session_and_order_counts(),
            F.sum(_session_order_pair_count()).alias("pairs"),
            money_sum("revenue").alias("revenue"),
            *channel_aggs,
        )
    )


def channel_conversion(
    sessions: DataFrame,
    orders: DataFrame,
    channels: Mapping[str, Column] | None = None,
    grain: str = "quarter",
) -> DataFrame:
    """Compute each channel's conversion rate by session period, to show which channels are improving.

    Channels are independent conditions, so a session may match several. A session with multiple
    orders counts once per order, which keeps the rates at or below 1.
    """
    channels = channels or marketing_channels()

    def conversion_rate(name: str) -> Column:
        return ratio(F.sum(f"{name}_orders"), F.sum(f"{name}_pairs")).alias(
            f"{name}_conv_rate"
        )

    return (
        monthly_traffic(sessions, orders, channels)
        .groupBy(*period_keys(grain, "month_start"))
        .agg(*map(conversion_rate, channels))
        .orderBy("year", grain)
    )


def session_order_trend(
    sessions: DataFrame, orders: DataFrame, grain: str = "month", distinct: bool = True
) -> DataFrame:
    """Compute sessions, orders, conversion rate, and revenue per order and per session, by session period.

    With ``distinct=False`` a session counts once per order, as it does in ``channel_conversion``.
    """
    session_count = F.sum("sessions" if distinct else "pairs")
    order_count = F.sum("orders")
    revenue = money_sum("revenue")
    return (
        monthly_traffic(sessions, orders)
        .groupBy(*period_keys(grain, "month_start"))
        .agg(
            session_count.alias("sessions"),
            order_count.alias("orders"),
            ratio(order_count, session_count).alias("session_to_order_conv_rate"),
            money_per(revenue, order_count).alias("revenue_per_order"),
            money_per(revenue, session_count).alias("revenue_per_session"),
        )
        .orderBy("year", grain)
    )


def page_views(views: DataFrame, url: str = PRODUCT_LIST) -> DataFrame:
    """Return all page views for the given URL."""
    return views.filter(col(URL) == url).select(
        SESSION_ID, VIEW_ID, col("created_at").alias("saw_product_page_at")
    )


def page_clickthrough(
    views: DataFrame, orders: DataFrame, url: str = PRODUCT_LIST
) -> DataFrame:
    """Compute monthly click-through and order rates for the sessions that viewed a page.

    A session clicked through if its maximum view ID exceeds that of its first view of the page that
    month. This takes a single pass over the log instead of a self-join.
    """
    is_target_page = col(URL) == url
    session_months = (
        views.groupBy(
            SESSION_ID, when(is_target_page, trunc(date_of(), "month")).alias("seen_in")
        )
        .agg(F.min(VIEW_ID).alias("first_id"), F.max(VIEW_ID).alias("last_id"))
        # A session has at most one row per calendar month here, plus one for all other pages.
        .withColumn(
            "went_on",
            F.max("last_id").over(Window.partitionBy(SESSION_ID)) > col("first_id"),
        )
        .filter(col("seen_in").isNotNull())
    )
    session_count = F.count("*")
    clickthrough_count = count_if("went_on")
    order_count = F.sum("orders")
    return (
        with_orders(session_months, orders)
        .groupBy(*period_keys(time="seen_in"))
        .agg(
            session_count.alias("sessions_to_product_page"),
            clickthrough_count.alias("clicked_to_next_page"),
            ratio(clickthrough_count, session_count).alias("clickthrough_rate"),
            order_count.alias("orders"),
            ratio(order_count, session_count).alias("products_to_order_rate"),
        )
    )


def landing_page_bounce_trend(
    sessions: DataFrame, views: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute monthly bounce and conversion rates per landing page. A bounce is a session with a single view."""
    landings = views.groupBy(SESSION_ID).agg(
        min_by(URL, VIEW_ID).alias("landing_page"),
        (F.min(VIEW_ID) == F.max(VIEW_ID)).alias("bounced"),
    )
    session_count, order_count = session_and_order_counts()
    return (
        with_orders(
            sessions.select(SESSION_ID, *period_keys()).join(landings, SESSION_ID),
            orders,
        )
        .groupBy("year", "month", "landing_page")
        .agg(session_count, count_if("bounced").alias("bounces"), order_count)
        .withColumns(
            {
                "bounce_rate": ratio("bounces", "sessions"),
                "conv_rate": ratio("orders", "sessions"),
            }
        )
    )


def channel_device_rollup(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate sessions, orders and revenue by quarter, channel and device, with subtotals.

    ``level`` is the number of dimensions that a row is grouped by. Subtotals are rolled up from the
    finest grain, so the raw sessions are aggregated only once.
    """
    period = concat(
        year("created_at").cast("string"),
        lit("-Q"),
        quarter("created_at").cast("string"),
    )
    keys = ["period", "channel", "device_type"]
    base_totals = (
        with_orders(
            sessions.select(
                SESSION_ID, period.alias("period"), channel(), "device_type"
            ),
            orders,
        )
        .groupBy(*keys)
        .agg(*session_and_order_counts(), money_sum_or_zero("revenue").alias("revenue"))
    )
    return (
        base_totals.rollup(*keys)
        .agg(
            (len(keys) - bit_count(grouping_id())).alias("level"),
            F.sum("sessions").alias("sessions"),
            F.sum("orders").alias("orders"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
        .select(
            "level",
            *keys,
            "sessions",
            "orders",
            "revenue",
            ratio("orders", "sessions").alias("conv_rate"),
        )
    )


def weekday_hour_traffic(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute traffic and conversion for each of the week's 168 hours, for bidding and staffing. Monday is 1.

    ``avg_sessions`` averages over all dates with that weekday from the first session to the last,
    including dates with no sessions.
    """
    hour_of_week = (weekday("created_at") * 24 + hour("created_at")).alias(
        "hour_of_week"
    )
    counts = (
        with_orders(sessions.select(SESSION_ID, hour_of_week), orders)
        .groupBy("hour_of_week")
        .agg(*session_and_order_counts())
    )
    date_range = sessions.agg(
        date_of(F.min("created_at")).alias("first"),
        date_of(F.max("created_at")).alias("last"),
    )
    day_of_week = floor(col("hour_of_week") / 24).cast("int")
    weekday_offset = pmod(day_of_week - weekday("first"), 7)
    num_dates = floor((datediff("last", "first") - weekday_offset) / 7) + 1
    return (
        date_range.withColumn(
            "hour_of_week", explode(sequence(lit(0), lit(7 * 24 - 1)))
        )
        .join(counts, "hour_of_week", "left")
        .select(
            (day_of_week + 1).alias("weekday"),
            pmod("hour_of_week", 24).alias("hour"),
            zero_if_null("sessions").alias("sessions"),
            zero_if_null("orders").alias("orders"),
            try_divide(zero_if_null("sessions"), num_dates).alias("avg_sessions"),
            ratio("orders", "sessions").alias("conv_rate"),
        )
    )
