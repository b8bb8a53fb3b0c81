"""Incremental product price and cost history (SCD Type 2), handling arbitrarily late order items."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct

from tillsight.functions.arithmetic import flag
from tillsight.functions.times import date_of
from tillsight.jobs.batching import split_initial_batch
from tillsight.sinks.folders import resolve_output_dir
from tillsight.sinks.stored import Batch, StoredTable
from tillsight.sources.tables import stream_table
from tillsight.streaming.runner import run_available_now

_PRODUCT_KEY = ["product_id"]


def _sum_items_by_price_and_cost(rows: DataFrame) -> DataFrame:
    return rows.groupBy("product_id", "sale_date", "price_usd", "cogs_usd").agg(
        F.sum("items").alias("items")
    )


def _build_price_periods(daily_counts: DataFrame) -> DataFrame:
    """Collapse each product's consecutive sale dates with the same most frequent price/cost pair into periods.

    The data is aggregated first, so the window functions process at most one row per product and date.
    """
    product_window = Window.partitionBy("product_id").orderBy("sale_date")
    most_frequent_pair = F.max(
        struct("items", struct("price_usd", "cogs_usd").alias("terms"))
    )["terms"]
    return (
        daily_counts.groupBy("product_id", "sale_date")
        .agg(most_frequent_pair.alias("terms"), F.sum("items").alias("items"))
        .withColumn("changed", flag(col("terms") != lag("terms").over(product_window)))
        .withColumn("run", F.sum("changed").over(product_window))
        .groupBy("product_id", "run", "terms")
        .agg(F.min("sale_date").alias("sale_date"), F.sum("items").alias("items_sold"))
        .withColumn("valid_to", lead("sale_date").over(product_window))
        .select(
            "product_id",
            col("sale_date").alias("valid_from"),
            "valid_to",
            "terms.*",
            "items_sold",
        )
    )


def product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Update and return the validity periods of each product's most frequent price/cost pair.

    Late-arriving items can split or merge periods, so daily counts for all pairs are also stored in ``terms``
    and used to rebuild the ``history`` of each product in a batch. Reruns read only new files.
    """
    output_path = resolve_output_dir(spark, "price-history", output_dir)
    counts_table = StoredTable(spark, f"{output_path}/terms")
    history_table = StoredTable(spark, f"{output_path}/history")

    def apply_batch(items: DataFrame, batch: Batch) -> None:
        sales = items.dropna(subset=["product_id", "price_usd", "cogs_usd"])
        counts_table.merge(
            sales.withColumns({"sale_date": date_of(), "items": lit(1)}),
            _PRODUCT_KEY,
            _sum_items_by_price_and_cost,
            batch,
        )
        history_table.upsert(
            _build_price_periods(counts_table.rows_like(sales, _PRODUCT_KEY)),
            _PRODUCT_KEY,
            batch,
        )

    return run_available_now(
        stream_table(spark, data_dir, "order_items"),
        output_path,
        split_initial_batch(apply_batch, batches),
        history_table,
    )
