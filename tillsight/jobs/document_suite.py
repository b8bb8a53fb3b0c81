"""Resumable job that builds the twelve document reports from the document store's raw exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.jobs.batching import run_concurrently
from tillsight.jobs.report_suite import publish_report, row_count
from tillsight.operators import extracts, nesting, sales
from tillsight.sinks.folders import resolve_output_dir
from tillsight.sinks.mirror import CollectionMirror
from tillsight.sinks.stored import Batch, StoredTable
from tillsight.sources.documents import ORDERS, SESSIONS
from tillsight.sources.tables import Shop, input_fingerprint, stream_table
from tillsight.streaming.runner import run_available_now

_EXPORTS = {"order_documents": ORDERS, "session_documents": SESSIONS}


def run_document_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild orders and sessions from their exports, write each document report, and return the row counts.

    Each export's directory holds its typed collection and quarantined records. Reruns read only new export
    files and recompute only incomplete or stale reports. A row split into chunks is counted once.
    """
    shop = Shop(spark, data_dir)
    output_path = resolve_output_dir(spark, "document-suite", output_dir)
    items, products = shop.items, shop.products
    export_streams = {
        export: stream_table(spark, data_dir, export) for export in _EXPORTS
    }
    input_batch = Batch(
        input_fingerprint(spark, data_dir, *_EXPORTS, "order_items", "products")
    )

    def sync_collection(export: str) -> DataFrame:
        mirror = CollectionMirror(spark, f"{output_path}/{export}", _EXPORTS[export])
        snapshot_df = run_available_now(
            export_streams[export],
            f"{output_path}/{export}",
            mirror.apply,
            mirror.table,
        )
        return snapshot_df.select(*_EXPORTS[export].columns)

    orders, sessions = run_concurrently(spark, sync_collection, _EXPORTS)
    reports = {
        "orders_in_range": lambda: extracts.orders_in_range(orders),
        "distinct_utm_sources": lambda: extracts.distinct_values(sessions),
        "orders_for_products": lambda: extracts.orders_for_products(orders),
        "order_price_and_cost": lambda: extracts.order_price_and_cost(orders),
        "session_segment": lambda: extracts.session_segment(sessions),
        "revenue_by_basket_size": lambda: extracts.revenue_by_basket_size(orders),
        "products_with_orders": lambda: nesting.products_with_orders(products, orders),
        "order_count_by_product": lambda: extracts.order_count_by_product(orders),
        "product_margin_ranking": lambda: extracts.product_margin_ranking(items),
        "session_count_by_source": lambda: extracts.session_count_by_source(sessions),
        "discounted_prices": lambda: sales.discounted_prices(orders),
        "orders_with_item_flags": lambda: nesting.orders_with_item_flags(orders, items),
    }

    def publish_and_count(name: str) -> DataFrame:
        report_df = publish_report(
            StoredTable(spark, f"{output_path}/{name}"), reports[name], input_batch
        )
        return row_count(
            name,
            (
                report_df.filter(col("chunk") == 0)
                if "chunk" in report_df.columns
                else report_df
            ),
        )

    return reduce(DataFrame.union, run_concurrently(spark, publish_and_count, reports))
