"""Streaming jobs over the tracker's pageview events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    make_dt_interval,
    min_by,
    struct,
    when,
)

from tillsight.definitions import PURCHASE_STEPS
from tillsight.functions.arithmetic import flag, zero_if_null
from tillsight.functions.labels import step_number
from tillsight.functions.times import to_calendar_seconds, hour_start
from tillsight.sinks.folders import resolve_output_dir
from tillsight.sinks.incremental import IncrementalTable
from tillsight.sinks.stored import Batch, StoredTable
from tillsight.sources.schemas import SESSION_ID, URL, VIEW_ID
from tillsight.sources.tables import stream_table
from tillsight.streaming.runner import run_available_now

VISIT_TIMEOUT_SECONDS = 30 * 60


def stream_pageview_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest pageviews into a table, deduplicating by id no matter how late a duplicate arrives."""
    job_dir = resolve_output_dir(spark, "pageview-ingest", output_dir)
    pageviews = StoredTable(spark, f"{job_dir}/pageviews")

    def append_new_pageviews(views: DataFrame, batch: Batch) -> None:
        pageviews.append_unseen(views, [VIEW_ID], batch)

    return run_available_now(
        stream_table(spark, data_dir, "website_pageviews"),
        job_dir,
        append_new_pageviews,
        pageviews,
    )


def stream_hourly_page_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain exact pageview and distinct session counts per page and clock hour.

    Distinct counts are not additive, so the hours affected by a batch are recomputed from the pageview log.
    """
    job_dir = resolve_output_dir(spark, "hourly-page-traffic", output_dir)
    key = ["hour_start", URL]

    def recompute_hourly_counts(
        view_log: StoredTable, table: StoredTable, batch: Batch
    ) -> None:
        affected_groups = (
            view_log.last_added().union(view_log.earlier_rows(key)).groupBy(*key)
        )
        counts = affected_groups.agg(
            count("*").alias("pageviews"), count_distinct(SESSION_ID).alias("sessions")
        )
        table.upsert(counts, key, batch)

    hourly_traffic = IncrementalTable(
        spark, job_dir, "traffic", ["hour_start", VIEW_ID], recompute_hourly_counts
    )
    views = stream_table(spark, data_dir, "website_pageviews").withColumn(
        "hour_start", hour_start()
    )
    return run_available_now(
        views.drop("created_at"), job_dir, hourly_traffic.apply, hourly_traffic.table
    )


def _merge_session_progress(progress: DataFrame) -> DataFrame:
    """Aggregate funnel progress to one row per session. Row order and duplicates do not affect the result."""
    step_sort_key = struct(-col("furthest_step"), "furthest_step_at")
    return progress.groupBy(SESSION_ID).agg(
        min_by("landing_page", "first_view_id").alias("landing_page"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.max("furthest_step").alias("furthest_step"),
        F.min(step_sort_key)["furthest_step_at"].alias("furthest_step_at"),
        F.min("first_view_id").alias("first_view_id"),
    )


def stream_session_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each session's landing page, time span, furthest purchase step and when it first reached that step."""
    job_dir = resolve_output_dir(spark, "session-funnel", output_dir)
    sessions = StoredTable(spark, f"{job_dir}/sessions")

    def update_funnel(progress: DataFrame, batch: Batch) -> None:
        sessions.merge(progress, [SESSION_ID], _merge_session_progress, batch)

    step = step_number(PURCHASE_STEPS)
    progress_per_view = stream_table(spark, data_dir, "website_pageviews").select(
        SESSION_ID,
        col(URL).alias("landing_page"),
        col("created_at").alias("first_at"),
        col("created_at").alias("last_at"),
        zero_if_null(step).alias("furthest_step"),
        when(step.isNotNull(), col("created_at")).alias("furthest_step_at"),
        col(VIEW_ID).alias("first_view_id"),
    )
    return run_available_now(progress_per_view, job_dir, update_funnel, sessions).drop(
        "first_view_id"
    )


def _activity_intervals(views: DataFrame) -> DataFrame:
    """Aggregate each session's deduplicated views into 30-minute buckets, within which a visit cannot time out."""
    return (
        views.groupBy(
            SESSION_ID,
            floor(to_calendar_seconds() / VISIT_TIMEOUT_SECONDS).alias("half_hour"),
        )
        .agg(
            F.min("created_at").alias("visit_start"),
            F.max("created_at").alias("visit_end"),
            count("*").alias("pageviews"),
        )
        .drop("half_hour")
    )


def _merge_intervals(spans: DataFrame) -> DataFrame:
    """Merge each session's intervals that overlap or are separated by at most the visit timeout.

    The window processes at most two rows per 30-minute bucket, however many pageviews a bot generates.
    """
    window = Window.partitionBy(SESSION_ID).orderBy("visit_start", "visit_end")
    previous_max_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    timeout = make_dt_interval(secs=lit(VISIT_TIMEOUT_SECONDS))
    return (
        spans.withColumn(
            "opens_visit", flag(col("visit_start") > previous_max_end + timeout)
        )
        .withColumn("visit", F.sum("opens_visit").over(window))
        .groupBy(SESSION_ID, "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("pageviews").alias("pageviews"),
        )
        .drop("visit")
    )


def stream_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each session into visits at inactivity gaps over 30 minutes. A late pageview may merge two visits."""
    job_dir = resolve_output_dir(spark, "visits", output_dir)

    def update_visits(view_log: StoredTable, table: StoredTable, batch: Batch) -> None:
        table.merge(
            _activity_intervals(view_log.last_added()),
            [SESSION_ID],
            _merge_intervals,
            batch,
        )

    visits = IncrementalTable(spark, job_dir, "visits", [VIEW_ID], update_visits)
    return run_available_now(
        stream_table(spark, data_dir, "website_pageviews").drop(URL),
        job_dir,
        visits.apply,
        visits.table,
    )
