"""Helpers for splitting work into sequential batches or concurrent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillsight.functions.arithmetic import zero_if_null
from tillsight.plans.lineage import reusing
from tillsight.sinks.stored import Batch

ApplyBatch = Callable[[DataFrame, Batch], None]
Part = TypeVar("Part")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 6


def split_by_id_range(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split into equal-width ID ranges, with each row in exactly one batch. IDs increase in arrival order."""
    if num_batches < 1:
        raise ValueError("at least one batch is needed")
    row_id = col(df.columns[0])
    min_id, max_id = df.agg(
        zero_if_null(F.min(row_id)), zero_if_null(F.max(row_id))
    ).first()
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        df.filter(row_id.between(start, next_start - 1))
        for start, next_start in pairwise(bounds)
    ]


def split_initial_batch(apply_batch: ApplyBatch, num_batches: int) -> ApplyBatch:
    """Wrap a batch handler to split the first micro-batch (the full backfill), so an interruption loses less work.

    Filters are not pushed down to streaming file sources, so the micro-batch is read once and cached until
    its last sub-batch is applied.
    """

    def process_micro_batch(batch_df: DataFrame, batch: Batch) -> None:
        if batch.number > 0:
            apply_batch(batch_df, batch)
            return
        with reusing(batch_df):
            for i, sub_batch_df in enumerate(split_by_id_range(batch_df, num_batches)):
                apply_batch(
                    sub_batch_df, Batch(f"{batch.feed} in {num_batches} parts", i)
                )

    return process_micro_batch


def run_concurrently(
    spark: SparkSession, func: Callable[[Part], Result], items: Iterable[Part]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
