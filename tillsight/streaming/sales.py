"""Streaming jobs that maintain running totals of order items and refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillsight.functions.arithmetic import margin, money_sum, zero_if_null
from tillsight.functions.times import date_of
from tillsight.plans.pruning import covering_range_filter
from tillsight.sinks.folders import resolve_output_dir
from tillsight.sinks.incremental import IncrementalTable
from tillsight.sinks.stored import Batch, StoredTable
from tillsight.sources.tables import load_table, stream_table
from tillsight.streaming.runner import run_available_now


def stream_product_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily items sold, revenue and margin per product. Late items update their original sale date.

    The state store holds one row per date and product, and only rows changed by a batch are emitted.
    """
    job_dir = resolve_output_dir(spark, "product-revenue", output_dir)
    daily_revenue = StoredTable(spark, f"{job_dir}/days")
    products = load_table(spark, data_dir, "products")
    key = ["sale_date", "product_id"]

    def upsert_daily_revenue(updates: DataFrame, batch: Batch) -> None:
        enriched = updates.join(products, "product_id", "left")
        daily_revenue.upsert(
            enriched.select(*key, "product_name", "items_sold", "revenue", "margin"),
            key,
            batch,
        )

    totals = (
        stream_table(spark, data_dir, "order_items")
        .groupBy(date_of().alias("sale_date"), "product_id")
        .agg(
            count("*").alias("items_sold"),
            money_sum("price_usd").alias("revenue"),
            money_sum(margin()).alias("margin"),
        )
    )
    return run_available_now(
        totals, job_dir, upsert_daily_revenue, daily_revenue, output_mode="update"
    )


def _refund_totals(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.sum("refunds").alias("refunds"),
        money_sum("refunded").alias("refunded"),
        F.max("last_refund_id").alias("last_refund_id"),
    )


def stream_refund_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_refund: int = 40,
) -> DataFrame:
    """Maintain a watchlist of customers whose total refunded amount is strictly greater than ``min_refund``.

    Totals are stored for all refunded customers, since any of them may exceed the threshold later;
    ``on_list`` flags those who already do.
    """
    job_dir = resolve_output_dir(spark, "refund-watchlist", output_dir)
    order_customers = (
        load_table(spark, data_dir, "shop_orders")
        .select("order_id", "user_id")
        .dropna()
    )

    def aggregate_by_customer(rows: DataFrame) -> DataFrame:
        return _refund_totals(rows, "user_id").withColumn(
            "on_list", zero_if_null("refunded") > min_refund
        )

    def update_refund_totals(
        refund_log: StoredTable, table: StoredTable, batch: Batch
    ) -> None:
        refunds = refund_log.last_added().select(
            "order_id",
            lit(1).alias("refunds"),
            col("refund_amount_usd").alias("refunded"),
            col("order_item_refund_id").alias("last_refund_id"),
        )
        candidate_orders = order_customers.filter(
            covering_range_filter(refunds, "order_id")
        )
        order_refunds = _refund_totals(refunds, "order_id").join(
            candidate_orders, "order_id"
        )
        table.merge(order_refunds, ["user_id"], aggregate_by_customer, batch)

    customers = IncrementalTable(
        spark, job_dir, "customers", ["order_item_refund_id"], update_refund_totals
    )
    totals = run_available_now(
        stream_table(spark, data_dir, "order_item_refunds"),
        job_dir,
        customers.apply,
        customers.table,
    )
    return totals.filter(col("refunded") > min_refund).drop("on_list")
