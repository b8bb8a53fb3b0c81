"""Item-level refunds and refund rate trends."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tillsight.definitions import MAIN_PRODUCTS
from tillsight.functions.arithmetic import (
    money_sum,
    money_sum_or_zero,
    zero_if_null,
    ratio,
)
from tillsight.functions.times import created_in_range, date_of, period_keys
from tillsight.plans.joins import left_join_many

# Inclusive (start, end) bounds, both at midnight, of the selling seasons compared in the refund report.
LATE_SEASONS = (("2013-06-01", "2013-12-30"), ("2014-06-01", "2014-12-30"))


def aggregate_refunds(refunds: DataFrame, key: str) -> DataFrame:
    """Compute the refund count (``refunds``) and total amount (``refunded``) per item or order key."""
    return refunds.groupBy(key).agg(
        count("*").alias("refunds"), money_sum("refund_amount_usd").alias("refunded")
    )


def order_lines_with_refunds(
    orders: DataFrame, items: DataFrame, products: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Left join refunds to items that have a matching order and product.

    Each item produces one row per refund, or a single row with a null amount if it has no refunds.
    """
    return (
        left_join_many(
            items,
            refunds.select("order_item_id", "refund_amount_usd"),
            "order_item_id",
            nullable=False,
        )
        .join(orders.select("order_id"), "order_id")
        .join(products, "product_id")
        .select("order_id", "product_id", "product_name", "refund_amount_usd")
    )


def product_refund_rates(
    items: DataFrame,
    refunds: DataFrame,
    windows: Sequence[tuple[str, str]] = LATE_SEASONS,
    product_ids: Sequence[int] = tuple(MAIN_PRODUCTS),
    per_window: bool = False,
) -> DataFrame:
    """Compute sales and refund rates for the given products by month of sale, within inclusive time windows.

    An item refunded twice counts as two sales and two refunds. With ``per_window``, a month covered by
    multiple windows gets one row per window and identical rows are deduplicated. Items are still read only once.
    """
    window_filters = [created_in_range(start=start, end=end) for start, end in windows]
    filtered_items = items.filter(reduce(operator.or_, window_filters))
    items_with_refunds = filtered_items.join(
        aggregate_refunds(refunds, "order_item_id"), "order_item_id", "left"
    )

    def build_product_metrics(product_id: int) -> list[Column]:
        is_product = col("product_id") == product_id
        line_count = zero_if_null(F.sum(when(is_product, coalesce("refunds", lit(1)))))
        refund_count = zero_if_null(F.sum(when(is_product, col("refunds"))))
        return [
            line_count.alias(f"P{product_id}_orders"),
            ratio(refund_count, line_count).alias(f"p{product_id}_refund_rate"),
        ]

    agg_exprs = [
        expr for product_id in product_ids for expr in build_product_metrics(product_id)
    ]
    if per_window:
        window_ids = array_compact(
            array(*(when(condition, i) for i, condition in enumerate(window_filters)))
        )
        by_window = items_with_refunds.withColumn(
            "window", explode(window_ids)
        ).groupBy("window", *period_keys())
        monthly_rates = by_window.agg(*agg_exprs).drop("window").distinct()
    else:
        monthly_rates = items_with_refunds.groupBy(*period_keys()).agg(*agg_exprs)
    return monthly_rates.orderBy("year", "month")


def refund_rate_year_over_year(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compare each product's monthly refund rate with the same month of the prior year, counting each item once."""
    prior_year_window = (
        Window.partitionBy("product_id", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        items.join(aggregate_refunds(refunds, "order_item_id"), "order_item_id", "left")
        .groupBy("product_id", *period_keys())
        .agg(
            count("*").alias("items_sold"),
            count("refunds").alias("items_refunded"),
            money_sum_or_zero("refunded").alias("refunded_usd"),
        )
        .withColumn("refund_rate", col("items_refunded") / col("items_sold"))
        .withColumn("prior_year_rate", F.max("refund_rate").over(prior_year_window))
    )


def refund_surge_periods(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Find each product's sale date range, if any, with the most refunded items in excess of its baseline rate.

    This is a maximum subarray problem: the best range ending on a date starts where the cumulative excess was
    lowest, so one pass over a product's dates finds it. The excess is multiplied by the product's total items
    sold to make it a whole number, which keeps comparisons exact.
    """
    daily_counts = (
        items.dropna(subset="product_id")
        .join(aggregate_refunds(refunds, "order_item_id"), "order_item_id", "left")
        .groupBy("product_id", date_of().alias("date"))
        .agg(count("*").alias("sold"), count("refunds").alias("refunded"))
    )
    product_window = Window.partitionBy("product_id")
    cumulative_window = product_window.orderBy("date")
    totals = {
        f"all_{name}": F.sum(name).over(product_window) for name in ("sold", "refunded")
    }
    totals |= {
        f"{name}_before": F.sum(name).over(cumulative_window) - col(name)
        for name in ("sold", "refunded")
    }

    def scaled_excess(sold: Column, refunded: Column) -> Column:
        return refunded.cast("decimal(17,0)") * col("all_sold") - sold.cast(
            "decimal(17,0)"
        ) * col("all_refunded")

    prior_totals = col("sold_before"), col("refunded_before")
    period_sold = col("sold_before") + col("sold") - col("start.sold_before")
    period_refunded = (
        col("refunded_before") + col("refunded") - col("start.refunded_before")
    )
    period_stats = struct(
        col("start.date").alias("first_date"),
        col("date").alias("last_date"),
        period_sold.alias("items_sold"),
        period_refunded.alias("items_refunded"),
        (
            scaled_excess(period_sold, period_refunded).cast("double") / col("all_sold")
        ).alias("excess_refunds"),
        (period_refunded / period_sold).alias("refund_rate"),
        try_divide(
            col("all_refunded") - period_refunded, col("all_sold") - period_sold
        ).alias("other_refund_rate"),
    )
    return (
        daily_counts.withColumns(totals)
        .withColumn(
            "start",
            F.max(struct(-scaled_excess(*prior_totals), "date", *prior_totals)).over(
                cumulative_window
            ),
        )
        .filter(scaled_excess(period_sold, period_refunded) > 0)
        .groupBy("product_id")
        .agg(
            min_by(
                period_stats,
                struct(-scaled_excess(period_sold, period_refunded), "date"),
            ).alias("period")
        )
        .select("product_id", "period.*")
    )
