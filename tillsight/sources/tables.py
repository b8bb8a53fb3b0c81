"""Readers for the shop's input tables, each a Parquet file or directory named ``<table>.parquet``."""

import re
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import StructType

from tillsight.sources.schemas import SCHEMAS, check_schema

# Streams process a backlog in micro-batches of about this size to limit the work lost on failure.
MAX_BYTES_PER_BATCH = 256 * 2**30


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with exactly its declared columns and types. Fails if the file schema is incompatible."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    check_schema(table, df.schema)
    if df.schema == SCHEMAS[table]:
        return df
    return df.select(
        *(col(field.name).cast(field.dataType) for field in SCHEMAS[table])
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files as they arrive.

    The table must exist and have a compatible schema, but its directory may be empty.
    """
    try:
        load_table(spark, data_dir, table)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return stream_files(spark, f"{data_dir}/{table}.parquet", SCHEMAS[table])


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a single Parquet file, or the files arriving in a directory, as a stream."""
    # The file source treats a plain path as a directory, whereas a glob pattern can also match a single file.
    parent, slash, name = re.sub(
        r"([\\*?\[\]{},])", r"\\\1", path.rstrip("/")
    ).rpartition("/")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        # By default, Spark skips files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(f"{parent}{slash}{{{name}}}")
    )


def input_fingerprint(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Hash the tables' file paths, sizes and modification times so a rerun can detect changed input."""
    paths = [f"{data_dir}/{table}.parquet" for table in tables]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


class Shop:
    """The tables in a data directory, each loaded and validated on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    @cached_property
    def sessions(self) -> DataFrame:
        return load_table(self._spark, self._data_dir, "website_sessions")

    @cached_property
    def views(self) -> DataFrame:
        return load_table(self._spark, self._data_dir, "website_pageviews")

    @cached_property
    def orders(self) -> DataFrame:
        return load_table(self._spark, self._data_dir, "shop_orders")

    @cached_property
    def items(self) -> DataFrame:
        return load_table(self._spark, self._data_dir, "order_items")

    @cached_property
    def refunds(self) -> DataFrame:
        return load_table(self._spark, self._data_dir, "order_item_refunds")

    @cached_property
    def products(self) -> DataFrame:
        return load_table(self._spark, self._data_dir, "products")

    @cached_property
    def product_pages(self) -> DataFrame:
        return load_table(self._spark, self._data_dir, "product_pages")

    @cached_property
    def order_documents(self) -> DataFrame:
        return load_table(self._spark, self._data_dir, "order_documents")

    @cached_property
    def session_documents(self) -> DataFrame:
        return load_table(self._spark, self._data_dir, "session_documents")
