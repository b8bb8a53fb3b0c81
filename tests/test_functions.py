from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, explode, lit

from tillsight.functions.arithmetic import money_per, ratio
from tillsight.functions.labels import channel
from tillsight.functions.times import (
    to_calendar_micros,
    created_in_range,
    hour_start,
    timestamp_literal,
    period_keys,
    seconds_between,
)


def test_ratio_rounds_half_up_exactly(spark):
    fractions = spark.range(-4000, 4000).select(
        col("id").alias("part"), explode(lit([3, 32, 800])).alias("whole")
    )
    for numerator, denominator, rate in fractions.withColumn(
        "rate", ratio("part", "whole")
    ).collect():
        assert rate == (Decimal(numerator) / denominator).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )


def test_ratio_is_exact_for_large_counts_and_null_for_zero_denominator(spark):
    just_below_midpoint = ratio(lit(712_499_999_999), lit(10**13))
    df = spark.range(1).select(
        just_below_midpoint,
        ratio(lit(1), lit(0)),
        money_per(lit(Decimal("0.01")), lit(32)),
    )
    assert tuple(df.first()) == (Decimal("0.0712"), None, Decimal("0.000313"))


@pytest.mark.parametrize(
    "bound, kept", [("before", [1]), ("end", [1, 2]), ("start", [2, 3]), ("after", [3])]
)
def test_created_in_range_treats_date_bounds_as_midnight(make, bound, kept):
    orders = make.orders(
        "created_at",
        "2013-05-31 23:59:59.999999",
        "2013-06-01",
        "2013-06-01 00:00:00.000001",
    )
    assert (
        sorted(
            row.order_id
            for row in orders.filter(
                created_in_range(**{bound: "2013-06-01"})
            ).collect()
        )
        == kept
    )


def test_time_functions_ignore_dst_in_session_time_zone(spark):
    before_dst = timestamp_literal("2013-03-10 01:59:00.7")
    in_dst_gap = timestamp_literal("2013-03-10 02:30:00.2")
    df = spark.range(1).select(
        hour_start(in_dst_gap),
        seconds_between(before_dst, in_dst_gap),
        to_calendar_micros(in_dst_gap) - to_calendar_micros(before_dst),
    )
    assert tuple(df.first()) == (datetime(2013, 3, 10, 2), 1859, 1_859_500_000)


def test_channel_uses_first_matching_rule(make):
    cases = {
        ("gsearch", "nonbrand", None): "gsearch_nonbrand",
        ("bsearch", "nonbrand", None): "bsearch_nonbrand",
        (None, "brand", "https://a.example"): "brand_search",
        (None, "nonbrand", ""): "organic_search",
        (None, None, None): "direct_type_in",
        ("GSearch", "nonbrand", None): "other",
        ("", None, None): "other",
    }
    sessions = make.sessions("utm_source utm_campaign http_referer", *cases).orderBy(
        "website_session_id"
    )
    assert [row.channel for row in sessions.select(channel()).collect()] == list(
        cases.values()
    )


def test_period_keys_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="fortnight"):
        period_keys("fortnight")
