"""Incremental upsert of the document store's nightly exports into the orders table."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs.batching import split_initial_batch
from tillsight.sinks.folders import resolve_output_dir
from tillsight.sinks.mirror import CollectionMirror
from tillsight.sources.documents import ORDERS
from tillsight.sources.tables import load_table, stream_table
from tillsight.streaming.runner import run_available_now


def upsert_order_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Seed the target table from ``shop_orders``, upsert the exports in batches, and return the result.

    The latest version of each order is kept regardless of arrival order; ``source_line_id`` identifies its
    export line. Reruns read only new export files and rewrite only the partitions containing orders
    with a newer version.
    """
    output_path = resolve_output_dir(spark, "order-upsert", output_dir)
    mirror = CollectionMirror(spark, output_path, ORDERS)
    export_stream = stream_table(spark, data_dir, "order_documents")
    mirror.start_from(load_table(spark, data_dir, "shop_orders"))
    orders = run_available_now(
        export_stream,
        output_path,
        split_initial_batch(mirror.apply, batches),
        mirror.table,
    )
    return orders.select(*ORDERS.columns, "source_line_id")
