import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from tests.comparison import assert_same_rows
from tillsight.catalog import all_queries, writes_tables
from tillsight.operators import navigation, queries, robots
from tillsight.plans import joins
from tillsight.plans.pruning import covering_range_filter
from tillsight.plans.series import fill_gaps
from tillsight.plans.slices import (
    SLICE,
    with_lead,
    with_slices,
    with_exclusive_prefix_sum,
)
from tillsight.sources.tables import Shop

# Simulate large tables: disable automatic broadcast joins and lower the skewed partition threshold to 10 KB.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
AQE_DISABLED_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.enabled": "false",
}


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def keyed_rows():
    rng = random.Random(0)
    positions = rng.sample(range(-(10**15), 10**15), 6000)
    return sorted(
        (rng.choice([0, rng.randrange(900)]), position, rng.choice([None, 1, 5]))
        for position in positions
    )


def test_with_lead_matches_python_reference_despite_duplicates(spark, keyed_rows):
    expected = [
        (*row, next_row[2] if next_row and next_row[0] == row[0] else None)
        for row, next_row in itertools.zip_longest(keyed_rows, keyed_rows[1:])
    ]
    df = spark.createDataFrame(
        keyed_rows * 2 + [keyed_rows[77]] * 6000, "key long, place long, value long"
    )
    assert_same_rows(with_lead(df, "key", "place", "value", "next"), expected)


def test_exclusive_prefix_sum_matches_python_reference(spark, keyed_rows):
    expected, totals = [], {}
    for key, position, value in keyed_rows:
        expected.append((key, position, value, totals.get(key, 0)))
        totals[key] = totals.get(key, 0) + (value or 0)
    df = spark.createDataFrame(keyed_rows, "key long, place long, value long")
    assert_same_rows(
        with_exclusive_prefix_sum(df, "key", "place", "value", "total"), expected
    )


def test_slice_size_is_bounded_for_hot_keys_and_duplicate_rows(spark):
    group = col("id") % 3
    df = spark.range(90_000).select(
        when(group == 2, col("id")).otherwise(group).alias("key"),
        when(group == 1, 5).otherwise(col("id")).alias("place"),
    )
    max_slice_rows = (
        with_slices(df, "key", "place")
        .groupBy("key", SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < 90_000 / 12


def test_left_join_many_splits_skewed_right_side(spark, configure):
    configure(LARGE_DATA_CONF)
    parents = spark.range(200).select(nullif("id", lit(150)).alias("key"))
    children = spark.range(50_000).select(
        when(col("id") < 100, col("id")).otherwise(7).alias("key"), "id"
    )
    joined = joins.left_join_many(parents, children, "key")
    assert "skew=true" in get_executed_plan(
        joined
    ) and "ReusedExchange" in get_executed_plan(joined)
    assert_same_rows(joined, parents.join(children, "key", "left"))


def test_join_summary_splits_skewed_partition(spark, configure):
    configure(LARGE_DATA_CONF)
    df = spark.range(50_000).select(
        when(col("id") < 100, col("id")).otherwise(7).alias("key"), "id"
    )
    assert "skew=true" in get_executed_plan(
        joins.join_summary(df, df.groupBy("key").count(), "key")
    )


def test_ids_are_broadcast_only_up_to_the_limit(spark, configure, monkeypatch):
    configure(LARGE_DATA_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 10)
    plans = [
        get_executed_plan(
            spark.range(99).join(joins.materialize_ids(spark.range(size), "id"), "id")
        )
        for size in (10, 11)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize("report", ["robots", "paths"])
def test_robot_sessions_are_salted_without_broadcast_or_aqe(
    spark, shops, configure, monkeypatch, report
):
    shop = Shop(spark, shops["awkward"])
    run_report = {
        "robots": lambda: robots.suspected_robot_sessions(shop.views),
        "paths": lambda: navigation.top_session_paths(
            shop.views, shop.orders, long_path=1000
        ),
    }[report]
    expected = run_report().collect()
    configure(LARGE_DATA_CONF | AQE_DISABLED_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    assert_same_rows(run_report(), expected)
    assert re.search(
        r"hashpartitioning\(website_session_id#\d+L, salt",
        get_executed_plan(run_report()),
    )


def test_hot_key_rows_are_spread_across_partitions(spark, configure, monkeypatch):
    configure(LARGE_DATA_CONF | AQE_DISABLED_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    df = spark.range(90_000).withColumn(
        "key", when(col("id") < 60_000, -1).otherwise(col("id") % 20_000)
    )
    hot_keys = joins.HotKeys(df, "key", lit(1), 2)
    partition_sizes = [
        size
        for _, size in hot_keys.their_rows()
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (sum(partition_sizes), hot_keys.other_rows().count()) == (
        80_000,
        10_000,
    ) and max(partition_sizes) < 35_000


def test_covering_range_filter_keeps_all_values_and_prunes_widest_gaps(spark):
    ids = [*range(0, 50_000, 1000), *range(900_000, 901_000)]
    filtered = spark.range(1_000_000).filter(
        covering_range_filter(spark.createDataFrame(zip(ids), "id long"), "id")
    )
    matched_ids = {row.id for row in filtered.collect()}
    assert matched_ids >= set(ids) and len(matched_ids) < 25_000


def test_gaps_are_filled_with_zeros_up_to_the_last_step(spark):
    totals = spark.createDataFrame(
        [("a", 1, 10), ("a", 3, 30), ("b", 4, 5)], "key string, step int, amount int"
    )
    expected = [("a", 1, 10), ("a", 2, 0), ("a", 3, 30), ("a", 4, 0), ("b", 4, 5)]
    assert_same_rows(fill_gaps(totals, "key", "step", lit(4), ["amount"]), expected)


@pytest.mark.parametrize(
    "name", [name for name, query in all_queries().items() if not writes_tables(query)]
)
def test_report_plans_avoid_cross_joins_global_windows_and_row_wise_udfs(
    spark, shops, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = (
        all_queries()[name](spark, shops["awkward"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "query, pushed, unread",
    [
        (queries.top_traffic_sources, "LessThan(created_at,2012-04-12", "device_type"),
        (
            queries.product_refund_rates,
            "GreaterThanOrEqual(created_at,2014-06-01",
            "price_usd",
        ),
        (
            queries.billing_test_revenue,
            "In(pageview_url, [/billing,/billing-2])",
            "website_pageview_id",
        ),
        (
            queries.funnel_counts_and_rates,
            "EqualTo(utm_source,gsearch)",
            "http_referer",
        ),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, data_root, configure, query, pushed, unread
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    scans = "".join(
        re.findall(
            "PushedFilters: .*", get_executed_plan(query(spark, f"{data_root}/sf0.001"))
        )
    )
    assert pushed in scans and unread not in scans
