"""Bot detection based on pageview count and rate. Bot sessions skew reports that count pageviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, lit, posexplode, sequence

from tillsight.functions.arithmetic import zero_if_null
from tillsight.functions.times import to_calendar_micros, to_calendar_seconds
from tillsight.plans.joins import HotKeys
from tillsight.sources.schemas import SESSION_ID, URL, VIEW_ID

_MINUTE_SECONDS = 60
_BLOCK_SECONDS = 600


def _session_activity_stats(views: DataFrame) -> DataFrame:
    """Compute each session's distinct pageviews, first and last timestamps, and peak pageviews in any 60 seconds.

    Sessions are partitioned into ten-minute blocks, each of which also includes the preceding minute. The
    sliding count is the difference of two cumulative sums, so it takes linear time regardless of pageview density.
    """
    block_ids = sequence(
        floor(to_calendar_seconds() / _BLOCK_SECONDS),
        floor((to_calendar_seconds() + _MINUTE_SECONDS) / _BLOCK_SECONDS),
    )
    block_window = Window.partitionBy(SESSION_ID, "block").orderBy("micros")
    cumulative_views = F.sum("views").over(block_window)
    lagged_cumulative_views = F.sum("views").over(
        block_window.rangeBetween(
            Window.unboundedPreceding, -_MINUTE_SECONDS * 1_000_000
        )
    )
    return (
        views.groupBy(SESSION_ID, "created_at")
        .agg(count_distinct(VIEW_ID).alias("views"))
        .select(
            "*",
            to_calendar_micros().alias("micros"),
            posexplode(block_ids).alias("copy", "block"),
        )
        .withColumn(
            "views_in_minute", cumulative_views - zero_if_null(lagged_cumulative_views)
        )
        .filter(col("copy") == 0)
        .groupBy(SESSION_ID)
        .agg(
            F.sum("views").alias("pageviews"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.max("views_in_minute").alias("peak_views_per_minute"),
        )
    )


def suspected_robot_sessions(
    views: DataFrame, min_views: int = 100, min_views_per_minute: int = 20
) -> DataFrame:
    """Return sessions with at least ``min_views`` pageviews in total or ``min_views_per_minute`` in any 60 seconds.

    A row count prefilter removes most sessions, which have too few pageviews to reach either threshold.
    """
    candidate_views = HotKeys(
        views, SESSION_ID, lit(1), min(min_views, min_views_per_minute)
    ).their_rows()
    distinct_page_counts = candidate_views.groupBy(SESSION_ID).agg(
        count_distinct(URL).alias("distinct_pages")
    )
    return (
        _session_activity_stats(candidate_views)
        .filter(
            (col("pageviews") >= min_views)
            | (col("peak_views_per_minute") >= min_views_per_minute)
        )
        .join(distinct_page_counts, SESSION_ID)
        .select(
            SESSION_ID,
            "pageviews",
            "distinct_pages",
            "first_at",
            "last_at",
            "peak_views_per_minute",
        )
    )
