"""Jobs that load the shop tables and document store exports into typed tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tillsight.jobs.batching import run_concurrently
from tillsight.plans.lineage import materialize
from tillsight.sinks.folders import resolve_output_dir
from tillsight.sinks.stored import overwrite_table
from tillsight.sources.documents import ORDERS, parse_documents, rejected_lines
from tillsight.sources.schemas import SHOP_TABLES
from tillsight.sources.tables import load_table


def profile_columns(table_name: str, table: DataFrame) -> DataFrame:
    """Return each column's data type, row count and null count, computed in a single pass."""
    column_stats = (
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(col(field.name).isNull()).alias("null_count"),
        )
        for field in table.schema
    )
    return table.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def load_shop_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the schemas of the six shop tables, write their rows unchanged, and profile the output columns.

    Nothing is written unless all six pass validation. Reruns overwrite the output tables.
    """
    output_path = resolve_output_dir(spark, "shop-tables", output_dir)
    tables = {name: load_table(spark, data_dir, name) for name in SHOP_TABLES}

    def write_and_profile(name: str) -> DataFrame:
        return profile_columns(
            name, overwrite_table(tables[name], f"{output_path}/{name}")
        )

    return reduce(DataFrame.union, run_concurrently(spark, write_and_profile, tables))


def load_order_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all exported order versions, writing valid records to ``accepted`` and invalid ones to ``quarantine``.

    Returns one row per export line, with either its typed fields or its rejection reason.
    """
    output_path = resolve_output_dir(spark, "order-documents", output_dir)
    raw_df = load_table(spark, data_dir, "order_documents").distinct()
    parsed_df = materialize(parse_documents(raw_df, ORDERS))
    accepted_df = overwrite_table(
        parsed_df.filter(col("reject_reason").isNull()).drop("reject_reason", "doc"),
        f"{output_path}/accepted",
    )
    quarantined_df = overwrite_table(
        rejected_lines(parsed_df), f"{output_path}/quarantine"
    )
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "line_id", "reject_reason", "_id", *ORDERS.columns
    )
