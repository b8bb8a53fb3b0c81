"""Exact ordered window computations that spread a skewed key across multiple tasks.

A window partitioned by session sorts all of a bot's views in a single task. These helpers sample a
bounded number of rows as boundaries and range-partition each key's rows into slices at its own
boundaries. A typical key has none and is not split; a key with a third of the rows gets a third of the
boundaries. Windows then run per key and slice. The boundaries affect only performance, never results.

The key and ordering columns must not be null, and rows that match on both must be exact duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    rand,
    row_number,
    sort_array,
    struct,
    when,
)

from tillsight.functions.arithmetic import zero_if_null
from tillsight.plans.lineage import materialize

SLICE = "slice"
BOUNDARIES_PER_PARTITION = 16
# Caps the size of every broadcast in this module, and the number of slices per key.
MAX_BOUNDARIES = 2**18
_DOWNSAMPLE_THRESHOLD = 256


def _sample_boundaries(
    df: DataFrame, key: str, order_col: str
) -> tuple[DataFrame, int]:
    """Return sampled boundary rows, each with the index of the slice it starts, and an upper bound on their count."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_count = min(BOUNDARIES_PER_PARTITION * num_partitions, MAX_BOUNDARIES // 2)
    # Each task keeps its nth row with probability of about k / n, giving a sample and a count estimate in one pass.
    weight = (
        monotonically_increasing_id().bitwiseAND(2**33 - 1) / _DOWNSAMPLE_THRESHOLD + 1
    )
    weighted = df.select(
        struct("*").alias("row"), rand(0).alias("lot"), weight.alias("weight")
    )
    sample = materialize(weighted.filter(col("lot") * col("weight") < 1))
    fraction = target_count / greatest(
        sample.agg(F.sum("weight")).scalar(), lit(2 * target_count)
    )
    boundaries = (
        sample.filter(col("lot") < fraction)
        .select("row.*")
        .limit(2 * target_count)
        .distinct()
    )
    numbered = boundaries.withColumn(
        SLICE, row_number().over(Window.partitionBy(key).orderBy(order_col))
    )
    # Materialize so that every consumer and task retry sees the same sample.
    return materialize(numbered), 2 * target_count


def with_bucket_index(
    df: DataFrame, splits: str, value_col: str, max_splits: int, output_col: str
) -> DataFrame:
    """Add a bucket index by binary search: the number of sorted ``splits`` less than or equal to ``value_col``."""
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_splits.bit_length())):
        probe = f"{output_col} + {2**bit}"
        df = df.withColumn(
            output_col,
            expr(
                f"if(get({splits}, {probe} - 1) <= `{value_col}`, {probe}, {output_col})"
            ),
        )
    return df


def _split_at_boundaries(
    df: DataFrame, key: str, order_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated boundary rows and the remaining rows, both with slice indexes.

    A heavily duplicated row is almost certain to be sampled, so its duplicates are dropped before any shuffle.
    """
    boundaries, max_splits = _sample_boundaries(df, key, order_col)
    splits = boundaries.groupBy(key).agg(
        sort_array(collect_list(order_col)).alias("cut_points")
    )
    bucketed = with_bucket_index(
        df.join(broadcast(splits), key, "left"),
        "cut_points",
        order_col,
        max_splits,
        SLICE,
    )
    is_boundary = get("cut_points", col(SLICE) - 1).eqNullSafe(col(order_col))
    # Use a generator because a filter would be pushed below the binary search, duplicating the expression at each step.
    remaining = bucketed.select(
        *df.columns, explode(when(~is_boundary, array(SLICE))).alias(SLICE)
    )
    return boundaries, remaining


def with_slices(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Add a ``slice`` index that is non-decreasing in ``order_col`` within each key. Some duplicates may be dropped."""
    boundaries, remaining = _split_at_boundaries(df, key, order_col)
    return remaining.unionByName(boundaries)


def with_lead(
    df: DataFrame, key: str, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Deduplicate rows and add the next ``value_col`` within each key as ``output_col``, or null for the last row."""
    boundaries, remaining = _split_at_boundaries(df, key, order_col)
    # Copy each boundary row into the previous slice, for lookahead only.
    lookahead_rows = boundaries.withColumns(
        {SLICE: col(SLICE) - 1, "lookout": lit(True)}
    )
    window = Window.partitionBy(key, SLICE).orderBy(order_col)
    return (
        remaining.unionByName(boundaries)
        .withColumn("lookout", lit(False))
        .unionByName(lookahead_rows)
        .withColumns(
            {
                output_col: lead(value_col).over(window),
                "next_position": lead(order_col).over(window),
            }
        )
        .filter(~col("lookout") & ~col(order_col).eqNullSafe(col("next_position")))
        .select(*df.columns, output_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, key: str, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over each key's preceding rows as ``output_col``. Rows must be distinct."""
    boundaries, remaining = _split_at_boundaries(df, key, order_col)
    sliced = remaining.unionByName(boundaries)
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per boundary.
    offsets = (
        sliced.groupBy(key, SLICE)
        .agg(F.sum(value_col).alias("slice_total"))
        .select(key, SLICE, F.sum("slice_total").over(preceding_slices).alias("offset"))
        .filter(col(SLICE) > 0)
    )
    preceding_rows = (
        Window.partitionBy(key, SLICE)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return sliced.join(broadcast(offsets), [key, SLICE], "left").select(
        *df.columns,
        (
            zero_if_null("offset") + zero_if_null(F.sum(value_col).over(preceding_rows))
        ).alias(output_col),
    )
