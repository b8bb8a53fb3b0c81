from pyspark.sql.functions import col, floor

from tests.comparison import assert_same_rows
from tests.tasks import (
    SINGLE_SHUFFLE_PARTITION_CONF,
    aggregates_before_shuffle,
    get_max_partition_rows,
)
from tillsight.operators import quality
from tillsight.operators.sessions import duplicate_views
from tillsight.sources.schemas import SESSION_ID, VIEW_ID


def test_audit_of_large_log_keeps_partition_size_bounded(spark, make, configure):
    configure(SINGLE_SHUFFLE_PARTITION_CONF)
    view_id = col("id") % 700_000
    views = spark.range(0, 1_400_000, numPartitions=1).select(
        view_id.alias(VIEW_ID), floor(view_id / 2).alias(SESSION_ID)
    )
    sessions = spark.range(5, 350_003).toDF(SESSION_ID)
    findings_df = quality.integrity_findings(
        sessions, views, make.orders(), make.items(), make.refunds(), make.products()
    )
    assert get_max_partition_rows(findings_df) < 300_000
    assert not aggregates_before_shuffle(duplicate_views(views))
    expected = [
        ("repeated_pageview", 700_000),
        ("pageview_unknown_session", 10),
        ("session_without_pageview", 3),
    ]
    assert_same_rows(
        quality.violations_per_check(findings_df).filter(col("violations") > 0),
        expected,
    )
