"""Helpers for running vectorised Python on executors in size-limited Arrow batches."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import ragged

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use roughly 20 times as much memory as the input text.
BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if it is unset, and add this checkout to the workers' ``PYTHONPATH``.

    Remote executors get the package through ``--py-files`` instead.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    # Disable tokenizer parallelism by default because each task has only one core.
    environment.setdefault("TOKENIZERS_PARALLELISM", "false")


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a generator function to each partition's Arrow batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    text_bytes: int | None = None,
) -> DataFrame:
    """Map each batch, or each slice of about ``text_bytes`` of ``text``, to the dict of columns ``func`` returns."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in (
                text_slices(batch["text"], text_bytes) if text_bytes else [slice(None)]
            ):
                yield pa.record_batch(func(batch[row_slice]))

    return map_partitions(df, process_partition, schema)


def text_slices(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Split a batch into row slices of about ``target_bytes``, keeping each text whole."""
    _, byte_offsets = ragged.from_binary(texts, np.uint8)
    row_offsets = [
        0,
        *(np.flatnonzero(np.diff(byte_offsets[:-1] // target_bytes)) + 1).tolist(),
        len(texts),
    ]
    return list(map(slice, row_offsets, row_offsets[1:]))
