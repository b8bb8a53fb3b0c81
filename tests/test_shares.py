import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.comparison import assert_same_rows
from tests.tasks import get_max_partition_rows
from tillsight.plans import shares


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(shares, "ROWS_PER_TASK", 1000)


@pytest.mark.parametrize("hot", [7, None])
def test_hot_key_aggregation_is_exact_without_partition_skew(spark, hot):
    df = spark.range(18_000).withColumn(
        "key", when(col("id") % 3 == 0, hot).otherwise(col("id") % 5000)
    )
    split = shares.Shares.of(df, ["key"])
    assert_same_rows(split.frequent.select("key").distinct(), [(hot,)])
    assert get_max_partition_rows(split.ordinary.repartition(split.tasks, "key")) < 1300
    assert_same_rows(
        shares.aggregate_by_key(df, ["key"], F.sum("id")),
        df.groupBy("key").agg(F.sum("id")),
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_get_new_rows_deduplicates_with_null_safe_equality(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    old = [(1, None), (None, None), (2, 2)]
    new = [(None, 1), (1, 0), (0, 0)]
    incoming_df, existing_df = (
        spark.createDataFrame(rows, "a long, b long")
        for rows in ((old + new) * 2 + new[:1] * 900, old)
    )
    assert_same_rows(shares.get_new_rows(incoming_df, existing_df, ["a", "b"]), new)
