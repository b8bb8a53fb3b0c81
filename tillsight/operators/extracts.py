"""Filters and simple aggregations in document store result format, with ``_id`` as the row key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from tillsight.definitions import PAID_SEARCH, TrafficSegment
from tillsight.functions.arithmetic import MONEY, money_sum_or_zero
from tillsight.functions.labels import matches_traffic_segment
from tillsight.functions.times import created_in_range


def orders_in_range(
    orders: DataFrame, start: str = "2012-03-19", before: str = "2012-03-25"
) -> DataFrame:
    """Return orders placed between ``start`` (inclusive) and ``before`` (exclusive)."""
    return orders.filter(created_in_range(start=start, before=before))


def distinct_values(df: DataFrame, field: str = "utm_source") -> DataFrame:
    """Return the distinct values of a field exactly as stored, including null."""
    return df.select(field).distinct()


def orders_for_products(
    orders: DataFrame, product_ids: Sequence[int] = (1, 2)
) -> DataFrame:
    """Return orders whose primary product is in ``product_ids``."""
    return orders.filter(col("primary_product_id").isin(*product_ids))


def order_price_and_cost(orders: DataFrame, product_id: int = 4) -> DataFrame:
    """Return the price and cost of one primary product's orders. An existing ``_id`` column is preserved."""
    id_column = col("_id" if "_id" in orders.columns else "order_id").alias("_id")
    return orders_for_products(orders, [product_id]).select(
        id_column, "price_usd", "cogs_usd"
    )


def session_segment(
    sessions: DataFrame,
    device_type: str = "desktop",
    traffic: TrafficSegment = PAID_SEARCH,
) -> DataFrame:
    """Filter sessions by device type, source and campaign."""
    return sessions.filter(
        (col("device_type") == device_type) & matches_traffic_segment(traffic)
    )


def revenue_by_basket_size(orders: DataFrame, product_id: int = 1) -> DataFrame:
    """Sum the revenue of one primary product's orders by number of items purchased."""
    return (
        orders_for_products(orders, [product_id])
        .groupBy(col("items_purchased").alias("_id"))
        .agg(money_sum_or_zero("price_usd").alias("total"))
    )


def order_count_by_product(
    orders: DataFrame, start: str | None = "2012-03-20"
) -> DataFrame:
    """Count orders placed on or after ``start`` per primary product."""
    return (
        orders.filter(created_in_range(start=start))
        .groupBy(col("primary_product_id").alias("_id"))
        .count()
    )


def product_margin_ranking(items: DataFrame) -> DataFrame:
    """Return each product's lifetime revenue, cost and margin, sorted by margin descending."""
    return (
        items.groupBy("product_id")
        .agg(
            money_sum_or_zero("price_usd").alias("price"),
            money_sum_or_zero("cogs_usd").alias("cost"),
        )
        .select(
            struct(col("product_id").alias("id")).alias("_id"),
            "price",
            "cost",
            (col("price") - col("cost")).cast(MONEY).alias("benefit"),
        )
        .orderBy(desc("benefit"), "_id")
    )


def session_count_by_source(sessions: DataFrame) -> DataFrame:
    """Count all sessions per traffic source, including null, sorted by count descending."""
    return (
        sessions.groupBy(col("utm_source").alias("_id"))
        .count()
        .orderBy(desc("count"), "_id")
    )
