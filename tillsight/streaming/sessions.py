"""Streaming jobs over sessions, their orders and exported session documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillsight.operators.sessions import EVENT_KEY, session_events
from tillsight.plans.lineage import materialize
from tillsight.sinks.folders import resolve_output_dir
from tillsight.sinks.incremental import IncrementalTable
from tillsight.sinks.mirror import CollectionMirror
from tillsight.sinks.stored import Batch, StoredTable
from tillsight.sources.documents import SESSIONS
from tillsight.sources.schemas import SESSION_ID
from tillsight.sources.tables import stream_table
from tillsight.streaming.runner import run_available_now


def _join_sessions_to_orders(events: DataFrame) -> DataFrame:
    """Left join each session in ``events`` to its orders placed within an hour of the session start."""
    is_session_start = col("order_id").isNull()
    sessions = events.filter(is_session_start).select(
        SESSION_ID, col("created_at").alias("session_at"), "utm_source"
    )
    orders = (
        events.filter(~is_session_start)
        .drop("utm_source")
        .withColumnRenamed("created_at", "ordered_at")
    )
    in_conversion_window = col("ordered_at").between(
        col("session_at"), col("session_at") + expr("INTERVAL 1 HOUR")
    )
    # Unlike a left join, an inner join lets Spark split skewed partitions when one session has many orders.
    matched = materialize(
        sessions.join(orders, SESSION_ID).filter(in_conversion_window)
    )
    unmatched = sessions.join(
        matched.select(SESSION_ID).distinct(), SESSION_ID, "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        SESSION_ID, "order_id", "session_at", "utm_source", "ordered_at", "price_usd"
    )


def stream_session_conversions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the session and order streams to track which sessions convert within an hour.

    A stream-stream outer join requires a watermark, which would drop late rows and delay the latest
    sessions. Instead, both streams are appended to one log, and the sessions affected by a batch are rejoined.
    """
    job_dir = resolve_output_dir(spark, "session-conversions", output_dir)

    def upsert_conversions(
        event_log: StoredTable, table: StoredTable, batch: Batch
    ) -> None:
        table.upsert(
            _join_sessions_to_orders(
                event_log.last_added().union(event_log.earlier_rows([SESSION_ID]))
            ),
            [SESSION_ID],
            batch,
        )

    conversions = IncrementalTable(
        spark, job_dir, "conversions", EVENT_KEY, upsert_conversions
    )
    streams = (
        stream_table(spark, data_dir, table)
        for table in ("website_sessions", "shop_orders")
    )
    return run_available_now(
        session_events(*streams), job_dir, conversions.apply, conversions.table
    )


def stream_session_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a typed table of each exported session's latest version, and quarantine malformed lines."""
    job_dir = resolve_output_dir(spark, "session-documents", output_dir)
    mirror = CollectionMirror(spark, job_dir, SESSIONS)
    lines = stream_table(spark, data_dir, "session_documents")
    return run_available_now(lines, job_dir, mirror.apply, mirror.table).drop(
        "source_exported_at"
    )
