"""Size-based repartitioning, so that larger inputs use more tasks rather than larger ones.

A standard aggregation first runs a partial aggregate on each input split. With high-cardinality keys, this
barely reduces the data and holds the whole split in memory, which can be millions of well-compressed rows.
These helpers shuffle such rows first, into a partition count based on the row count. Only the few hot keys,
which would skew those partitions, still use map-side aggregation.

The row count and hot keys are estimated from a sample, which affects only performance, never results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

ROWS_PER_TASK = 500_000
_SAMPLES_PER_TASK = 500
# Equivalent to 10% of a task's rows: the minimum to treat a key as hot, or to use an otherwise idle core.
_HOT_KEY_MIN_SAMPLES = 50


@dataclass(frozen=True)
class Shares:
    """Rows split by key into regular and hot-key sets, with the number of tasks that the regular rows need."""

    ordinary: DataFrame
    frequent: DataFrame
    tasks: int

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> "Shares":
        """Separate hot-key rows from the rest. Scans the input once."""
        key_hash = xxhash64(*key)
        sample_count = col("count")
        sample = (
            rows.sample(fraction=_SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0)
            .groupBy(key_hash.alias("digest"))
            .count()
        )
        hot_hashes, regular_samples = sample.agg(
            collect_list(when(sample_count >= _HOT_KEY_MIN_SAMPLES, col("digest"))),
            coalesce(
                F.sum(when(sample_count < _HOT_KEY_MIN_SAMPLES, sample_count)), lit(1)
            ),
        ).first()
        cores = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            regular_samples // _HOT_KEY_MIN_SAMPLES,
        )
        is_hot = key_hash.isin(hot_hashes)
        return cls(
            rows.filter(~is_hot),
            rows.filter(is_hot),
            max(cores, math.ceil(regular_samples / _SAMPLES_PER_TASK)),
        )


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group and aggregate rows, optimized for high-cardinality keys and fixed-size aggregates."""
    split = Shares.of(rows, key)
    regular_agg = (
        split.ordinary.repartition(split.tasks, *key).groupBy(*key).agg(*aggregates)
    )
    return regular_agg.union(split.frequent.groupBy(*key).agg(*aggregates))


def deduplicate(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows, like ``distinct`` but optimized for mostly unique input."""
    return aggregate_by_key(rows, rows.columns, count("*").alias("_copies")).drop(
        "_copies"
    )


def get_new_rows(rows: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return distinct rows whose key is not in ``existing`` (null-safe). Rows sharing a key must be identical."""
    # Unlike a null-safe join, a join on a struct preserves the input partitioning.
    join_key = struct(*key).alias("_key")
    num_tasks = Shares.of(rows.select(*key).union(existing.select(*key)), key).tasks
    incoming = deduplicate(rows).select("*", join_key).repartition(num_tasks, "_key")
    return incoming.join(
        existing.select(join_key).repartition(num_tasks, "_key"), "_key", "left_anti"
    ).drop("_key")
