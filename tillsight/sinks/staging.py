"""Temporary views for reusing a result within a Spark session."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def register_temp_view(df: DataFrame, name: str, cache: bool = True) -> DataFrame:
    """Register ``df`` as a temporary view and return a DataFrame that reads from it.

    With ``cache``, the view is computed once, on first use, and spills to disk if memory is short; blocks
    lost with an executor are recomputed. Registering the same name again replaces the view and releases its cache.
    """
    spark = df.sparkSession
    spark.catalog.dropTempView(name)
    df.createTempView(name)
    if cache:
        spark.catalog.cacheTable(name, StorageLevel.MEMORY_AND_DISK)
    return spark.table(name)
