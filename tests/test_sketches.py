"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, pmod, sqrt, when

from tests.comparison import run_sql
from tillsight.definitions import FUNNEL_PAGES
from tillsight.operators import queries, sketches


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, shops, data_root):
    return f"{data_root}/sf0.1" if request.param == "large" else shops[request.param]


def test_page_reach_is_within_five_percent(spark, data_dir):
    sql = """
        SELECT pageview_url, year(created_at) AS year, month(created_at) AS month, count(DISTINCT website_session_id)
        FROM website_pageviews WHERE pageview_url IS NOT NULL GROUP BY pageview_url, ROLLUP (year, month)
    """
    exact = {row[:3]: row[3] for row in run_sql(data_dir, sql).fetchall()}
    rows = queries.approx_page_reach(spark, data_dir).collect()
    assert len(rows) == len(exact)
    assert {row[:3]: row[3] for row in rows} == pytest.approx(exact, rel=0.05)


def test_time_on_page_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT pageview_url, list_sort(list(date_sub('second', created_at, left_at)))
        FROM (
            SELECT *, lead(created_at) OVER session AS left_at
            FROM (SELECT DISTINCT * FROM website_pageviews)
            WINDOW session AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)
        )
        WHERE pageview_url IS NOT NULL AND left_at IS NOT NULL GROUP BY ALL
    """
    exact = dict(run_sql(data_dir, sql).fetchall())
    rows = queries.approx_time_on_page(spark, data_dir).collect()
    assert sorted(row.pageview_url for row in rows) == sorted(exact)
    for url, count, *estimates in rows:
        assert count == len(exact[url])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            rank_lo = bisect_left(exact[url], estimate)
            rank_hi = bisect_right(exact[url], estimate)
            assert (
                rank_lo < rank_hi
                and rank_lo / count <= quantile + 0.005
                and rank_hi / count >= quantile - 0.005
            )


def assert_top_referers_match(rows, exact: dict[str, int]) -> None:
    total = sum(exact.values())
    estimates = {row.http_referer: row.approx_sessions for row in rows}
    assert len(estimates) == len(rows) and all(
        row.total_sessions == total for row in rows
    )
    assert {
        referer for referer, count in exact.items() if count >= total / 1000
    } <= set(estimates)
    for referer, estimate in estimates.items():
        assert (
            exact[referer] >= total / 2000
            and abs(estimate - exact[referer]) <= total / 2000
        )


def test_top_referers_include_all_heavy_hitters(spark, data_dir):
    sql = """
        SELECT http_referer, count(*) FROM website_sessions
        WHERE utm_source IS NULL AND http_referer IS NOT NULL GROUP BY ALL
    """
    rows = queries.approx_top_referers(spark, data_dir).collect()
    assert_top_referers_match(rows, dict(run_sql(data_dir, sql).fetchall()))


def test_top_referers_are_found_when_cardinality_far_exceeds_sketch_size(spark):
    site = when(col("id") % 2 == 0, col("id")).otherwise(
        -floor(sqrt(pmod(F.hash("id"), 700**2)))
    )
    sessions = spark.range(600_000).select(
        lit(None).alias("utm_source"),
        concat(lit("süß"), site.cast("string")).alias("http_referer"),
    )
    rows = sketches.approx_top_referers(sessions).collect()
    assert len(rows) > 100
    assert_top_referers_match(
        rows, dict(sessions.groupBy("http_referer").count().collect())
    )


def test_funnel_overlap_error_is_within_three_percent_of_union_size(spark, data_dir):
    sql = "SELECT pageview_url, list(DISTINCT website_session_id) FROM website_pageviews GROUP BY ALL"
    session_ids_by_url = dict(run_sql(data_dir, sql).fetchall())
    rows = queries.approx_funnel_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(FUNNEL_PAGES), 2)
    )
    for page_a, page_b, union, overlap in rows:
        ids_a = set(session_ids_by_url.get(page_a, ()))
        ids_b = set(session_ids_by_url.get(page_b, ()))
        assert 0 <= overlap <= union
        assert (union, overlap) == pytest.approx(
            (len(ids_a | ids_b), len(ids_a & ids_b)), abs=0.03 * len(ids_a | ids_b)
        )
