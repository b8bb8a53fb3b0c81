"""Customer value, retention and RFM (recency, frequency, monetary) reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    datediff,
    expr,
    first,
    lit,
    min_by,
    struct,
    trunc,
    when,
    year,
)

from tillsight.functions.arithmetic import (
    MONEY,
    flag,
    money_per,
    money_sum,
    money_sum_or_zero,
    zero_if_null,
    ratio,
)
from tillsight.functions.times import date_of
from tillsight.operators.refunds import aggregate_refunds
from tillsight.plans.lineage import materialize
from tillsight.plans.series import fill_gaps
from tillsight.plans.slices import with_lead, with_exclusive_prefix_sum
from tillsight.sources.schemas import SESSION_ID

# Wide enough for a sum of 64-bit ids.
_ITEM_TOTAL_TYPE = "decimal(38,0)"


def _customer_orders(orders: DataFrame) -> DataFrame:
    """Filter out guest orders (null ``user_id``)."""
    return orders.filter(col("user_id").isNotNull())


def _totals_above(
    payments: DataFrame, transaction_type: str, threshold: int
) -> DataFrame:
    """Return users whose total ``amount`` exceeds a threshold. Each row's ``amount`` covers ``payments`` payments."""
    return (
        payments.groupBy("user_id")
        .agg(
            F.sum("items").cast(_ITEM_TOTAL_TYPE).alias("total_items"),
            money_sum("amount").alias("sum_of_prices"),
            money_per(F.sum("amount"), F.sum("payments")).alias(
                "average_price_of_goods"
            ),
        )
        .filter(col("sum_of_prices") > threshold)
        .select(lit(transaction_type).alias("type"), "*")
    )


def high_value_customers(
    orders: DataFrame,
    refunds: DataFrame,
    min_spend: int = 90,
    min_refund: int = 40,
    refund_items: str = "id_sum",
) -> DataFrame:
    """Return customers whose purchases exceed ``min_spend`` and those whose refunds exceed ``min_refund``.

    A customer may be listed under both types, and guests count as one customer. For refunds the
    existing report sums the refund ids as ``total_items``; ``refund_items="count"`` counts them instead.
    """
    item_aggregations = {
        "id_sum": F.sum(col("order_item_refund_id").cast(_ITEM_TOTAL_TYPE)),
        "count": count("*"),
    }
    if refund_items not in item_aggregations:
        raise ValueError(
            f"refund_items must be one of {sorted(item_aggregations)}, not {refund_items!r}"
        )
    purchases = orders.select(
        "user_id",
        col("items_purchased").cast(_ITEM_TOTAL_TYPE).alias("items"),
        col("price_usd").alias("amount"),
        flag(col("price_usd").isNotNull()).alias("payments"),
    )
    order_refunds = (
        refunds.groupBy("order_id")
        .agg(
            item_aggregations[refund_items].alias("items"),
            money_sum("refund_amount_usd").alias("amount"),
            count("refund_amount_usd").alias("payments"),
        )
        .join(orders.select("order_id", "user_id"), "order_id")
    )
    return _totals_above(purchases, "purchase", min_spend).unionByName(
        _totals_above(order_refunds, "refund", min_refund)
    )


def customer_net_value(
    orders: DataFrame, refunds: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute each customer's lifetime value net of costs and refunds, with their first order's traffic source."""
    lifetime_totals = (
        _customer_orders(orders)
        .join(aggregate_refunds(refunds, "order_id"), "order_id", "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
            min_by(SESSION_ID, struct("created_at", "order_id")).alias(SESSION_ID),
            money_sum_or_zero("price_usd").alias("revenue"),
            money_sum_or_zero("cogs_usd").alias("cost"),
            zero_if_null(F.sum("refunds")).alias("refunds"),
            money_sum_or_zero("refunded").alias("refunded"),
        )
    )
    return lifetime_totals.join(sessions, SESSION_ID, "left").select(
        "user_id",
        "orders",
        "first_order_at",
        "last_order_at",
        col("utm_source").alias("first_utm_source"),
        col("utm_campaign").alias("first_utm_campaign"),
        "revenue",
        "cost",
        "refunds",
        "refunded",
        (col("revenue") - col("cost") - col("refunded")).cast(MONEY).alias("net_value"),
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""

    def truncate_to_month(timestamp: Column | str) -> Column:
        return trunc(date_of(timestamp), "month")

    def months_since_cohort(month: Column) -> Column:
        return (
            (year(month) - year("cohort_month")) * 12
            + F.month(month)
            - F.month("cohort_month")
        )

    customer_orders = _customer_orders(orders)
    cohort_activity = (
        customer_orders.groupBy(
            "user_id", truncate_to_month("created_at").alias("order_month")
        )
        .agg(money_sum("price_usd").alias("revenue"))
        # Window partitions stay small: each customer has at most one row per calendar month.
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            months_since_cohort(col("order_month")).alias("months_since"),
        )
        .agg(
            count("*").alias("active_users"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
    )
    cohort_age = months_since_cohort(
        truncate_to_month(customer_orders.agg(F.max("created_at")).scalar())
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_users = first("active_users").over(cohort_window)
    return fill_gaps(
        cohort_activity,
        "cohort_month",
        "months_since",
        cohort_age,
        ["active_users", "revenue"],
    ).select(
        "cohort_month",
        "months_since",
        cohort_users.alias("cohort_users"),
        "active_users",
        "revenue",
        F.sum("revenue").over(cohort_window).cast(MONEY).alias("cumulative_revenue"),
        (col("active_users") / cohort_users).alias("retention"),
    )


def reorder_rates(
    orders: DataFrame, horizons: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Compute, per primary product, the share of customer orders followed by a reorder within each horizon (in days).

    Each rate includes only orders at least as old as the horizon, to avoid a bias against new products.
    """
    order_history = _customer_orders(orders).select(
        "user_id",
        struct("created_at", "order_id").alias("position"),
        date_of().alias("date"),
        "primary_product_id",
    )
    as_of = date_of(orders.agg(F.max("created_at")).scalar())

    def compute_reorder_rate(horizon_days: int) -> Column:
        is_eligible = col("age") >= horizon_days
        reorder_count = count_if(
            is_eligible & (datediff("next_date", "date") <= horizon_days)
        )
        return ratio(reorder_count, count_if(is_eligible)).alias(
            f"reorder_rate_{horizon_days}d"
        )

    return (
        with_lead(order_history, "user_id", "position", "date", "next_date")
        .withColumn("age", datediff(as_of, "date"))
        .groupBy("primary_product_id")
        .agg(count("*").alias("orders"), *map(compute_reorder_rate, horizons))
    )


def customer_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute each customer's recency in days, order count and total spend, as of the latest order in the data."""
    as_of = date_of(orders.agg(F.max("created_at")).scalar())
    return (
        _customer_orders(orders)
        .groupBy("user_id")
        .agg(
            F.max("created_at").alias("last_order_at"),
            count("*").alias("frequency"),
            money_sum_or_zero("price_usd").alias("monetary"),
        )
        .select(
            "user_id",
            datediff(as_of, date_of("last_order_at")).alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def customer_rfm_scores(orders: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score each customer's RFM metrics by quantile, based on the share of customers with strictly worse values.

    Scores are exact and ties get the same score. To avoid ranking all customers in a single task, a cumulative
    count over each metric's distinct values gives the score thresholds, which customers are compared against.
    """
    customers = materialize(customer_rfm_metrics(orders))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    histogram = materialize(
        customers.select(
            *(
                metric.cast(MONEY).alias(score_name)
                for score_name, metric in metrics.items()
            )
        )
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .agg(count("*").alias("customers"))
    )
    customer_count = customers.count()
    thresholds = (
        with_exclusive_prefix_sum(histogram, "score", "merit", "customers", "worse")
        .groupBy(
            "score",
            (1 + expr(f"({num_quantiles} * worse) div {max(customer_count, 1)}")).alias(
                "grade"
            ),
        )
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def compute_score(score_name: str) -> Column:
        qualifying_scores = [
            when(metrics[score_name] >= row.merit, row.grade)
            for row in thresholds
            if row.score == score_name
        ]
        return array_max(array(lit(1), *qualifying_scores))

    return customers.withColumns(
        {score_name: compute_score(score_name) for score_name in metrics}
    )
