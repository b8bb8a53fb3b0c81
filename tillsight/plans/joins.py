"""Join helpers for skewed keys.

Most operators avoid skew by aggregating both sides to one row per key before joining. When the
individual rows are needed, these helpers structure the join so that adaptive query execution (AQE)
can split skewed partitions.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillsight.plans.lineage import materialize

MAX_BROADCAST_IDS = 1_000_000


def left_join_many(
    parents: DataFrame, children: DataFrame, key: str, nullable: bool = True
) -> DataFrame:
    """Perform a one-to-many left join where the children may be skewed on the join key.

    Spark cannot split the right side of a left join, but it can split either side of an inner join,
    and broadcast either if it is small. Matched and unmatched parents are therefore computed separately.
    If the parents' key is never null, ``nullable=False`` skips a third pass for null keys.
    """
    # With null keys filtered out, both joins read the same parents and reuse one shuffle.
    non_null_parents = parents.filter(col(key).isNotNull())
    null_key_parents = parents.filter(col(key).isNull())
    unmatched = join_summary(
        non_null_parents, children.select(key).distinct(), key, "left_anti"
    )
    if nullable:
        unmatched = unmatched.unionByName(null_key_parents)
    return non_null_parents.join(children, key).unionByName(
        unmatched, allowMissingColumns=True
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate grouped by the join key.

    By default Spark reuses the aggregate's partitioning for the join, so it cannot split a skewed
    partition. Rebalancing the aggregate, which is the smaller side, gives the join its own shuffle.
    """
    return rows.join(summary.hint("rebalance"), key, how)


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(
        *(col(name).alias(f"other_{name}") for name in key)
    ).distinct()
    # A null-safe join hashes different expressions than the distinct, so it gets its own shuffle that AQE can split.
    join_condition = reduce(
        operator.and_, (col(name).eqNullSafe(col(f"other_{name}")) for name in key)
    )
    return rows.join(other_keys, join_condition, how)


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    return _filter_by_keys(rows, other, key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, using null-safe equality."""
    return _filter_by_keys(rows, other, key, "left_anti")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and hint a broadcast if it is small, or a rebalance otherwise."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_IDS else df.hint("rebalance")


def materialize_ids(rows: DataFrame, key: str) -> DataFrame:
    """Materialize an ID column and mark it for broadcast if it is small enough."""
    return broadcast_if_small(materialize(rows.select(key)))


class HotKeys:
    """Keys whose total row weight reaches a threshold, so that their rows can be processed separately."""

    def __init__(self, rows: DataFrame, key: str, weight: Column, threshold: int):
        self._rows, self._key = rows, key
        self._ids = materialize(
            rows.groupBy(key)
            .agg(F.sum(weight).alias("weight"))
            .filter(col("weight") >= threshold)
        )
        self._count, self._total = self._ids.agg(count("*"), F.sum("weight")).first()

    def their_rows(self) -> DataFrame:
        return self._filtered("left_semi")

    def other_rows(self) -> DataFrame:
        return self._filtered("left_anti")

    def _filtered(self, how: str) -> DataFrame:
        """Filter by the hot keys, using a salted join to balance tasks if there are too many keys to broadcast.

        Only keys heavier than an average partition get multiple salts, so there are fewer of them than partitions.
        """
        rows, key = self._rows, self._key
        if self._count <= MAX_BROADCAST_IDS:
            return rows.join(broadcast(self._ids.select(key)), key, how)
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt_counts = self._ids.select(
            key, ceil(col("weight") / self._total * num_partitions).alias("salts")
        )
        # Hashing the partition ID spreads even duplicate rows and, unlike a random salt, is stable across task retries.
        salt = pmod(
            xxhash64(spark_partition_id(), *rows.columns), coalesce("salts", lit(1))
        )
        salted_rows = rows.join(
            broadcast(salt_counts.filter(col("salts") > 1)), key, "left"
        ).withColumn("salt", salt)
        salted_keys = salt_counts.select(
            key, explode(sequence(lit(0), col("salts") - 1)).alias("salt")
        )
        return salted_rows.join(salted_keys, [key, "salt"], how).drop("salts", "salt")
