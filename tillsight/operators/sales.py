"""Revenue and margin reports by product, channel and period, including discount impact."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import DecimalType

from tillsight.definitions import MAIN_PRODUCTS, TEN_PERCENT_DISCOUNT, Discount
from tillsight.functions.arithmetic import (
    MONEY,
    margin,
    money_per,
    money_sum,
    money_sum_or_zero,
    zero_if_null,
    ratio,
)
from tillsight.functions.labels import channel
from tillsight.functions.times import date_of, period_keys
from tillsight.operators.refunds import aggregate_refunds
from tillsight.operators.sessions import session_and_order_counts, with_orders
from tillsight.plans.series import fill_gaps
from tillsight.sources.schemas import SESSION_ID


def product_revenue_margin(
    items: DataFrame, labels: Mapping[int, str] = MAIN_PRODUCTS
) -> DataFrame:
    """Compute monthly revenue and margin for each labelled product (null if unsold) and across all products."""
    product_aggs = [
        money_sum(when(col("product_id") == product_id, amount)).alias(
            f"{label}_{suffix}"
        )
        for product_id, label in labels.items()
        for suffix, amount in (("rev", col("price_usd")), ("marg", margin()))
    ]
    return (
        items.groupBy(*period_keys())
        .agg(
            *product_aggs,
            money_sum("price_usd").alias("total_revenue"),
            money_sum(margin()).alias("total_margin"),
        )
        .orderBy("year", "month")
    )


def daily_sales_trend(
    items: DataFrame, trailing_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute gap-filled daily sales since each product's first sale, with trailing and cumulative revenue.

    Window functions run on one row per product and date, regardless of the product's sales volume.
    """
    valid_items = items.filter(col("product_id").isNotNull())
    daily_sales = valid_items.groupBy("product_id", date_of().alias("sale_date")).agg(
        count("*").alias("items_sold"), money_sum_or_zero("price_usd").alias("revenue")
    )
    last_sale_date = date_of(valid_items.agg(F.max("created_at")).scalar())
    filled_sales = fill_gaps(
        daily_sales,
        "product_id",
        "sale_date",
        last_sale_date,
        ["items_sold", "revenue"],
    )
    product_window = Window.partitionBy("product_id").orderBy("sale_date")
    frame_starts = {f"revenue_{days}d": 1 - days for days in trailing_days}
    frame_starts["cumulative_revenue"] = Window.unboundedPreceding
    return filled_sales.withColumns(
        {
            name: F.sum("revenue")
            .over(product_window.rowsBetween(start, 0))
            .cast(MONEY)
            for name, start in frame_starts.items()
        }
    )


def channel_net_margin(
    sessions: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    refunds: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Compute each product's quarterly margin net of refunds, attributed to the order's marketing channel.

    Each item is counted once. Items with no matching order or session are labelled ``unattributed``.
    """
    order_channels = (
        orders.select("order_id", SESSION_ID)
        .join(sessions.select(SESSION_ID, channel()), SESSION_ID)
        .drop(SESSION_ID)
    )
    group_keys = ["year", "quarter", "channel", "product_id"]
    amount_cols = {"revenue": "price_usd", "cost": "cogs_usd", "refunded": "refunded"}
    return (
        items.join(aggregate_refunds(refunds, "order_item_id"), "order_item_id", "left")
        .join(order_channels, "order_id", "left")
        .groupBy(
            *period_keys("quarter"),
            coalesce("channel", lit("unattributed")).alias("channel"),
            "product_id",
        )
        .agg(
            count("*").alias("items_sold"),
            *(
                money_sum_or_zero(source).alias(name)
                for name, source in amount_cols.items()
            ),
        )
        .join(products, "product_id", "left")
        .select(*group_keys, "product_name", "items_sold", *amount_cols)
        .withColumn(
            "net_margin", (col("revenue") - col("cost") - col("refunded")).cast(MONEY)
        )
    )


def product_launch_impact(
    products: DataFrame,
    items: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    days: int = 30,
) -> DataFrame:
    """Compare shop-wide conversion and revenue per session for ``days`` days before and after each product launch.

    The launch date is the date of the product's first sale. Sessions are pre-aggregated by date so that
    overlapping launch periods reuse the same daily totals.
    """
    daily_totals = (
        with_orders(sessions.select(SESSION_ID, date_of().alias("date")), orders)
        .groupBy("date")
        .agg(*session_and_order_counts(), money_sum("revenue").alias("revenue"))
    )
    dates_around_launch = (
        items.groupBy("product_id")
        .agg(date_of(F.min("created_at")).alias("launch_date"))
        .join(products.select("product_id"), "product_id")
        .withColumn("offset", explode(sequence(lit(-days), lit(days - 1))))
        .withColumn("date", date_add("launch_date", "offset"))
    )
    return (
        dates_around_launch.join(daily_totals, "date", "left")
        .groupBy(
            "product_id",
            when(col("offset") < 0, "before").otherwise("after").alias("period"),
            "launch_date",
        )
        .agg(
            zero_if_null(F.sum("sessions")).alias("sessions"),
            zero_if_null(F.sum("orders")).alias("orders"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn("conv_rate", ratio("orders", "sessions"))
        .withColumn("revenue_per_session", money_per("revenue", "sessions"))
    )


def _is_discounted(discount: Discount) -> Column:
    return col("price_usd") > lit(discount.threshold)


def _cast_to_discount_scale(
    amount: Column, discount: Discount, integer_digits: int
) -> Column:
    """Cast ``amount`` to a decimal with enough scale to hold a money value times the discount factor exactly."""
    scale = MONEY.scale + max(0, -discount.factor.as_tuple().exponent)
    return amount.cast(DecimalType(integer_digits + scale, scale))


def _final_price(discount: Discount) -> Column:
    price = col("price_usd")
    return _cast_to_discount_scale(
        when(_is_discounted(discount), price * lit(discount.factor)).otherwise(price),
        discount,
        11,
    )


def discounted_prices(
    orders: DataFrame, discount: Discount = TEN_PERCENT_DISCOUNT
) -> DataFrame:
    """Return each order's price before and after the discount, without rounding."""
    return orders.select(
        col("price_usd").alias("originalPrice"),
        _final_price(discount).alias("finalprice"),
    )


def discount_margin_impact(
    orders: DataFrame, discount: Discount = TEN_PERCENT_DISCOUNT
) -> DataFrame:
    """Compute the discount's margin impact and count orders it makes unprofitable, by month and primary product."""
    final_margin = _final_price(discount) - col("cogs_usd")
    return (
        orders.dropna(subset=["price_usd", "cogs_usd"])
        .groupBy(*period_keys(), "primary_product_id")
        .agg(
            count("*").alias("orders"),
            count_if(_is_discounted(discount)).alias("discounted_orders"),
            money_sum(margin()).alias("margin_before"),
            _cast_to_discount_scale(F.sum(final_margin), discount, 21).alias(
                "margin_after"
            ),
            _cast_to_discount_scale(
                F.sum(margin()) - F.sum(final_margin), discount, 21
            ).alias("discount_cost"),
            count_if((margin() >= 0) & (final_margin < 0)).alias(
                "orders_turned_to_loss"
            ),
        )
    )
