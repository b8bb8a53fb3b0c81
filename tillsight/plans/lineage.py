"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tillsight.session import get_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def reusing(*results: DataFrame) -> Iterator[None]:
    """Lazily persist DataFrames for the duration of the block, for reuse by every plan that contains them.

    Results are cached on executor disks, and lost partitions are recomputed. Pass each DataFrame after
    those it depends on. DataFrames that are already cached are left unchanged.
    """
    persisted = [
        df.persist(StorageLevel.DISK_ONLY)
        for df in results
        if df.storageLevel == StorageLevel.NONE
    ]
    try:
        yield
    finally:
        for df in reversed(persisted):
            df.unpersist()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table, for iterative jobs that repeatedly join their own results.

    A checkpoint inherits its plan's size estimate, and those estimates multiply with every join until
    computing them takes longer than the query itself. Reading back a table resets the statistics.
    """
    return RollingTable().replace(df)


class RollingTable:
    """A loop's latest result, stored as in ``materialize_to_parquet``. Each write then deletes the previous table."""

    def __init__(self):
        self._written: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        path = f"{get_checkpoint_dir(spark)}/scratch-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        if self._written:
            previous_path = spark._jvm.org.apache.hadoop.fs.Path(self._written)
            previous_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                previous_path, True
            )
        self._written = path
        return spark.read.schema(df.schema).parquet(path)
