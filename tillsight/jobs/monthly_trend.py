"""Incremental refresh of the monthly trend, handling out-of-order and arbitrarily late sessions and orders."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from tillsight.functions.arithmetic import flag, money_sum
from tillsight.functions.times import period_keys
from tillsight.jobs.batching import split_initial_batch
from tillsight.operators.sessions import EVENT_KEY, session_events
from tillsight.sinks.folders import resolve_output_dir
from tillsight.sinks.incremental import IncrementalTable
from tillsight.sinks.stored import Batch, StoredTable
from tillsight.sources.schemas import SESSION_ID
from tillsight.sources.tables import stream_table
from tillsight.streaming.runner import run_available_now


def _aggregate_monthly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("year", "month").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("orders").alias("orders"),
        money_sum("revenue").alias("revenue"),
    )


def _compute_session_deltas(
    new_events: DataFrame, previous_events: DataFrame
) -> DataFrame:
    """Compute the change in monthly totals for each session with new events.

    A new session contributes all its orders, including any that arrived before it. An existing session
    contributes only its new orders. Orders whose session has not arrived yet remain pending.
    """
    is_new = col("is_new")
    is_session_start = col("order_id").isNull()
    is_new_session = bool_or(is_new & is_session_start)

    def aggregate_delta(agg_func: Callable[[Column], Column], column: str) -> Column:
        return when(is_new_session, agg_func(col(column))).otherwise(
            agg_func(when(is_new, col(column)))
        )

    return (
        new_events.withColumn("is_new", lit(True))
        .unionByName(previous_events.withColumn("is_new", lit(False)))
        .groupBy(SESSION_ID)
        .agg(
            F.max(when(is_session_start, col("created_at"))).alias("started_at"),
            flag(is_new_session).alias("sessions"),
            aggregate_delta(count, "order_id").alias("orders"),
            aggregate_delta(F.sum, "price_usd").alias("revenue"),
        )
        .filter(col("started_at").isNotNull())
        .select(*period_keys(time="started_at"), "sessions", "orders", "revenue")
    )


def monthly_trend_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the incremental table of monthly sessions, orders and revenue.

    Each batch of ``session_events`` updates only the affected months.
    """

    def merge_deltas(
        events_table: StoredTable, monthly_table: StoredTable, batch: Batch
    ) -> None:
        deltas = _compute_session_deltas(
            events_table.last_added(), events_table.earlier_rows([SESSION_ID])
        )
        monthly_table.merge(deltas, ["year", "month"], _aggregate_monthly_totals, batch)

    return IncrementalTable(spark, folder, "months", EVENT_KEY, merge_deltas)


def refresh_monthly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge sessions and orders into the monthly trend table in batches, and return the result.

    Reruns resume after the last committed batch and read only new files.
    """
    output_path = resolve_output_dir(spark, "monthly-trend", output_dir)
    trend = monthly_trend_table(spark, output_path)
    events = session_events(
        *(
            stream_table(spark, data_dir, table)
            for table in ("website_sessions", "shop_orders")
        )
    )
    return run_available_now(
        events, output_path, split_initial_batch(trend.apply, batches), trend.table
    )
