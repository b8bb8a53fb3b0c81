"""The twelve business reports as one job that can be stopped and resumed."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillsight.definitions import LANDER_TEST
from tillsight.jobs.batching import run_concurrently
from tillsight.operators import queries
from tillsight.operators.lander_experiment import filter_test_sessions
from tillsight.operators.sessions import orders_per_session
from tillsight.operators.traffic import monthly_traffic
from tillsight.plans.lineage import reusing
from tillsight.sinks.folders import resolve_output_dir
from tillsight.sinks.stored import Batch, StoredTable
from tillsight.sources.schemas import SESSION_ID, SHOP_TABLES
from tillsight.sources.tables import Shop, input_fingerprint, load_table

_LOG = logging.getLogger(__name__)

Report = Callable[[SparkSession, str], DataFrame]

BUSINESS_REPORTS: tuple[Report, ...] = (
    queries.order_lines_with_refunds,
    queries.high_value_customers,
    queries.top_traffic_sources,
    queries.channel_conversion,
    queries.session_order_trend,
    queries.product_revenue_margin,
    queries.product_refund_rates,
    queries.page_clickthrough,
    queries.cross_sell_matrix,
    queries.billing_test_value,
    queries.lander_test_value,
    queries.funnel_counts_and_rates,
)


def run_report_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reports: Sequence[Report] = BUSINESS_REPORTS,
) -> DataFrame:
    """Write each business report to a folder of its name, and return the rows written per report.

    All input schemas are checked first. A report shows only once it is written in full, and is marked
    with the input that it came from: a rerun redoes only those unfinished or made from other input.
    """
    for table in SHOP_TABLES:
        load_table(spark, data_dir, table)
    folder = resolve_output_dir(spark, "report-suite", output_dir)
    this_input = Batch(input_fingerprint(spark, data_dir, *SHOP_TABLES))

    def publish(report: Report) -> DataFrame:
        output = StoredTable(spark, f"{folder}/{report.__name__}")
        return row_count(
            report.__name__,
            publish_report(output, lambda: report(spark, data_dir), this_input),
        )

    with reusing(*_get_shared_intermediates(Shop(spark, data_dir))):
        return reduce(DataFrame.union, run_concurrently(spark, publish, reports))


def _get_shared_intermediates(shop: Shop) -> list[DataFrame]:
    """What the reports would compute more than once. Each has at most a row per session."""
    return [
        orders_per_session(shop.orders),
        monthly_traffic(shop.sessions, shop.orders),
        filter_test_sessions(shop.sessions, LANDER_TEST).select(SESSION_ID),
    ]


def publish_report(
    output: StoredTable, report: Callable[[], DataFrame], this_input: Batch
) -> DataFrame:
    """A report as read back from its table, to which it is written unless it is finished for this input."""
    if output.has_applied(this_input):
        _LOG.info("%s is already finished for this input", output.path)
    else:
        output.replace(report(), this_input)
    return output.read()


def row_count(report: str, rows: DataFrame) -> DataFrame:
    return rows.agg(lit(report).alias("report"), count("*").alias("row_count"))
