"""Helpers for inspecting partition sizes, physical plans and stage metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

# Simulates a fixed shuffle partition count that is too low for the data volume.
SINGLE_SHUFFLE_PARTITION_CONF = {"spark.sql.shuffle.partitions": "1"}


def get_max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def aggregates_before_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan's last branch aggregates its input before any shuffle."""
    return (
        "Aggregate"
        in df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Sum ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled`` over the block's stages; populated on exit."""
    spark_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = spark_context.dagScheduler().nextStageId()
    yield metrics
    spark_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, spark_context.dagScheduler().nextStageId()):
        stage = spark_context.statusStore().lastStageAttempt(stage_id)
        metrics["rows_read"] += stage.inputRecords()
        metrics["rows_shuffled"] += stage.shuffleWriteRecords()
        metrics["bytes_shuffled"] += stage.shuffleWriteBytes()
