"""Approximate metrics from mergeable sketches, for cases where an exact result would shuffle the whole log."""

from collections.abc import Sequence
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from tillsight.definitions import FUNNEL_PAGES
from tillsight.functions.times import period_keys, seconds_between
from tillsight.plans.slices import with_lead
from tillsight.sources.schemas import SESSION_ID, URL, VIEW_ID

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REACH_LG_K = 14
# 2^16 theta sketch entries give a standard error of 0.4%, and exact results for sets up to that size.
_OVERLAP_LG_K = 16
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    """Bucket the input partitions so that their sketches merge in two stages instead of in a single task."""
    return pmod(spark_partition_id(), _MERGE_BUCKETS)


def approx_page_reach(views: DataFrame) -> DataFrame:
    """Estimate distinct sessions per page by month, by year (null month) and overall (null year).

    Builds one sketch per page and month, then unions those sketches for the longer periods.
    """
    grouping_sets = [[URL, "year", "month"], [URL, "year"], [URL]]
    return (
        views.filter(col(URL).isNotNull())
        .groupBy(URL, *period_keys())
        .agg(hll_sketch_agg(SESSION_ID, _REACH_LG_K).alias("sketch"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_sessions"))
    )


def approx_time_on_page(
    views: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate time-on-page percentiles per page, in whole seconds until the session's next view by timestamp."""
    timeline = views.select(
        SESSION_ID, struct("created_at", VIEW_ID).alias("position"), URL
    )
    seconds = seconds_between("position.created_at", "next_view.created_at")
    estimates = percentile_approx(
        seconds, [percent / 100 for percent in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        with_lead(timeline, SESSION_ID, "position", "position", "next_view")
        .dropna(subset=[URL, "next_view"])
        .groupBy(URL)
        .agg(
            count("*").alias("timed_views"),
            *(
                estimates[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def approx_top_referers(sessions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find referers with at least ``min_share`` of the untagged sessions, using a frequent-items sketch.

    The count error is under a quarter of that share, so every referer at the threshold is returned and
    none below half of it is. Memory use does not depend on the number of distinct referers.
    """
    top_k = ceil(2 / min_share)
    max_tracked = ceil(12 / min_share)
    partial_sketches = (
        sessions.filter(col("utm_source").isNull() & col("http_referer").isNotNull())
        .select("http_referer", _merge_bucket().alias("lane"))
        .groupBy("lane")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("http_referer"), lit(max_tracked)
            ).alias("sketch"),
            count("*").alias("sessions"),
        )
    )
    # Group by a constant so that empty input yields no rows: Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), lit(max_tracked)).alias(
            "sketch"
        ),
        F.sum("sessions").alias("total_sessions"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return merged.select(
        inline(estimates).alias("http_referer", "approx_sessions"), "total_sessions"
    ).filter(col("approx_sessions") >= col("total_sessions") * (0.75 * min_share))


def approx_funnel_overlap(
    views: DataFrame, pages: Sequence[str] = FUNNEL_PAGES
) -> DataFrame:
    """For each pair of pages, estimate how many sessions viewed either page and how many viewed both.

    Builds one theta sketch per page, then takes the union and intersection of each pair.
    """
    sketch_cols = {page: f"sketch_{index}" for index, page in enumerate(sorted(pages))}
    partial_sketches = (
        views.filter(col(URL).isin(*pages))
        .select(SESSION_ID, URL, _merge_bucket().alias("lane"))
        .groupBy("lane", URL)
        .agg(theta_sketch_agg(SESSION_ID, _OVERLAP_LG_K).alias("sketch"))
    )
    merged = partial_sketches.agg(
        *(
            theta_union_agg(when(col(URL) == page, col("sketch")), _OVERLAP_LG_K).alias(
                name
            )
            for page, name in sketch_cols.items()
        )
    )

    def build_pair_struct(page_a: str, page_b: str) -> Column:
        return struct(
            lit(page_a).alias("page_a"),
            lit(page_b).alias("page_b"),
            col(sketch_cols[page_a]).alias("a"),
            col(sketch_cols[page_b]).alias("b"),
        )

    return (
        merged.select(
            inline(
                array(
                    *(build_pair_struct(*pair) for pair in combinations(sketch_cols, 2))
                )
            )
        )
        .withColumn(
            "approx_either", theta_sketch_estimate(theta_union("a", "b", _OVERLAP_LG_K))
        )
        .withColumn(
            "approx_both",
            least(theta_sketch_estimate(theta_intersection("a", "b")), "approx_either"),
        )
        .drop("a", "b")
    )
