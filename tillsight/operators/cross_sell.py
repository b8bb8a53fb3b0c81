"""Cross-sell and market basket analysis."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    size,
    sort_array,
)

from tillsight.definitions import FOURTH_PRODUCT_LAUNCH, MAIN_PRODUCTS
from tillsight.functions.arithmetic import zero_if_null, ratio
from tillsight.functions.times import created_in_range
from tillsight.plans.joins import materialize_ids, join_summary, left_join_many
from tillsight.plans.lineage import materialize
from tillsight.plans.pruning import within_id_range

CROSS_SELL_PRODUCT_ID = "cross_sell_product_id"


def primary_orders_since(
    orders: DataFrame, after: str | None = FOURTH_PRODUCT_LAUNCH
) -> DataFrame:
    """Return orders placed strictly after a date, with their primary product."""
    return orders.filter(created_in_range(after=after)).select(
        "order_id", "primary_product_id", col("created_at").alias("ordered_at")
    )


def _cross_sell_items(items: DataFrame, primary_orders: DataFrame) -> DataFrame:
    """Return cross-sold items, pruned to the order id range of ``primary_orders``."""
    cross_sold = items.filter(col("is_primary_item") == 0).select(
        "order_id", col("product_id").alias(CROSS_SELL_PRODUCT_ID)
    )
    return within_id_range(cross_sold, primary_orders, "order_id")


def cross_sell_pairs(
    orders: DataFrame, items: DataFrame, after: str | None = FOURTH_PRODUCT_LAUNCH
) -> DataFrame:
    """Left join orders placed after a date to their add-ons. Orders without add-ons get a null product."""
    primary_orders = primary_orders_since(orders, after)
    return left_join_many(
        primary_orders,
        _cross_sell_items(items, primary_orders),
        "order_id",
        nullable=False,
    )


def cross_sell_matrix(
    orders: DataFrame,
    items: DataFrame,
    after: str | None = FOURTH_PRODUCT_LAUNCH,
    product_ids: Sequence[int] = tuple(MAIN_PRODUCTS),
    distinct_orders: bool = False,
) -> DataFrame:
    """Compute the cross-sell count and rate of each of ``product_ids`` per primary product.

    By default this counts the rows of ``cross_sell_pairs``, so an order with two add-ons counts twice.
    With ``distinct_orders`` an order counts at most once in the total and in each cell.
    """
    primary_orders = primary_orders_since(orders, after)
    count_columns = {product_id: f"_xsold_p{product_id}" for product_id in product_ids}
    counts_per_order = (
        _cross_sell_items(items, primary_orders)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("add_ons"),
            *(
                count_if(col(CROSS_SELL_PRODUCT_ID) == product_id).alias(name)
                for product_id, name in count_columns.items()
            ),
        )
    )

    def aggregate_count(count: Column) -> Column:
        return count_if(count > 0) if distinct_orders else F.sum(count)

    return (
        primary_orders.join(counts_per_order, "order_id", "left")
        .groupBy("primary_product_id")
        .agg(
            aggregate_count(coalesce("add_ons", lit(1))).alias("total_orders"),
            *(
                aggregate_count(zero_if_null(name)).alias(name)
                for name in count_columns.values()
            ),
        )
        .withColumns(
            {
                f"p{product_id}_xsell_rt": ratio(name, "total_orders")
                for product_id, name in count_columns.items()
            }
        )
    )


def cross_sell_attach_rates(
    orders: DataFrame, items: DataFrame, after: str | None = FOURTH_PRODUCT_LAUNCH
) -> DataFrame:
    """Compute attach rates for the whole catalogue: the share of a primary product's orders that include an add-on.

    ``lift`` is the attach rate divided by the add-on's share of all orders; above 1 means a positive association.
    """
    primary_orders = primary_orders_since(orders, after).filter(
        col("primary_product_id").isNotNull()
    )
    pair_counts = materialize(
        primary_orders.join(
            _cross_sell_items(items, primary_orders)
            .filter(col(CROSS_SELL_PRODUCT_ID).isNotNull())
            .distinct(),
            "order_id",
        )
        .groupBy("primary_product_id", CROSS_SELL_PRODUCT_ID)
        .agg(F.count("*").alias("pair_orders"))
    )
    primary_counts = primary_orders.groupBy("primary_product_id").agg(
        F.count("*").alias("primary_orders")
    )
    add_on_counts = pair_counts.groupBy(CROSS_SELL_PRODUCT_ID).agg(
        F.sum("pair_orders").alias("add_on_orders")
    )
    attach_rate = col("pair_orders") / col("primary_orders")
    overall_rate = col("add_on_orders") / primary_orders.agg(F.count("*")).scalar()
    return join_summary(
        join_summary(pair_counts, primary_counts, "primary_product_id"),
        add_on_counts,
        CROSS_SELL_PRODUCT_ID,
    ).select(
        "primary_product_id",
        CROSS_SELL_PRODUCT_ID,
        "pair_orders",
        "primary_orders",
        attach_rate.alias("attach_rate"),
        (attach_rate / overall_rate).alias("lift"),
    )


def frequent_product_sets(
    items: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Find all frequent itemsets of two or more products, as candidates for bundles.

    Uses parallel FP-growth, which is exact and never enumerates the subsets of a basket. Products below
    the support threshold are pruned first, so basket size is bounded by the number of frequent products.
    """
    order_products = materialize(
        items.filter(col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    total_baskets = order_products.select("order_id").distinct().count()
    min_count = max(min_baskets, ceil(min_support * total_baskets))
    frequent_products = materialize_ids(
        order_products.groupBy("product_id").count().filter(col("count") >= min_count),
        "product_id",
    )
    baskets = materialize(
        order_products.join(frequent_products, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(collect_list("product_id").alias("items"))
        .filter(size("items") > 1)
        .select("items")
    )
    # Subtract 0.5 so that floating-point error cannot shift the count threshold.
    adjusted_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=adjusted_support)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        sort_array("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / total_baskets).alias("support"),
    )
