"""Jobs that each publish one dataset for downstream use: session facts, audit findings or document exports."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import nesting, quality, sessions
from tillsight.sinks.folders import resolve_output_dir
from tillsight.sinks.stored import overwrite_table
from tillsight.sources.tables import Shop


def session_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table with one row per session, which can serve most web reports without scanning pageviews."""
    shop = Shop(spark, data_dir)
    facts = sessions.session_facts(shop.sessions, shop.views, shop.orders)
    return overwrite_table(
        facts, resolve_output_dir(spark, "session-facts", output_dir)
    )


def shop_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the IDs that fail the integrity checks the reports rely on, and return violation counts per check."""
    shop = Shop(spark, data_dir)
    findings = quality.integrity_findings(
        shop.sessions, shop.views, shop.orders, shop.items, shop.refunds, shop.products
    )
    return quality.violations_per_check(
        overwrite_table(
            findings, resolve_output_dir(spark, "integrity-findings", output_dir)
        )
    )


def export_nested_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export orders with nested items and refunds as JSON Lines, and return the output read back as a DataFrame.

    Use ``StoredTable.folders`` to locate the current export directory.
    """
    shop = Shop(spark, data_dir)
    documents = nesting.nested_orders(
        shop.orders, shop.items, shop.refunds, shop.products
    )
    return overwrite_table(
        documents,
        resolve_output_dir(spark, "nested-orders", output_dir),
        file_format="json",
    )
