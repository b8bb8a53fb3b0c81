"""Bucketing and range clustering to speed up key joins and time-range scans, in place of indexes."""

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from tillsight.functions.times import date_of
from tillsight.jobs.batching import run_concurrently
from tillsight.plans.shares import Shares
from tillsight.sinks.folders import Folder, VersionLog, resolve_output_dir
from tillsight.sinks.stored import overwrite_table
from tillsight.sources.schemas import SESSION_ID, VIEW_ID
from tillsight.sources.tables import Shop

_ROWS_PER_BUCKET = 16_000_000
_MAX_BUCKETS = 2**16
_SAMPLES_PER_PARTITION = 200
_COPIES_PER_ARRAY = 2**16


@dataclass(frozen=True)
class ClusteredTable:
    """A table stored in two parts with disjoint keys.

    ``bucketed`` supports joins and aggregations on the key without a shuffle. ``overflow`` holds null keys
    and the few skewed keys, in files that can be read in parallel. Tables clustered together assign
    each key to the same part, so their corresponding parts can be joined independently.
    """

    bucketed: DataFrame
    overflow: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.bucketed.unionByName(self.overflow)


@dataclass(frozen=True)
class _LayoutMetadata:
    """Storage layout of the tables written by one run. ``columns`` maps each table name to its DDL schema."""

    number: int
    run: str
    key: str
    buckets: int
    columns: dict[str, str]

    def catalog_name(self, table: str) -> str:
        return f"{table}_{self.run}"

    def folder(self, spark: SparkSession, path: str, table: str) -> str:
        # Use an absolute path because the catalog resolves relative paths against the warehouse directory.
        return Folder(spark, f"{path}/data/{self.run}/{table}").absolute_path


def _is_skewed_key(keys_df: DataFrame, row_count: int, num_partitions: int) -> Column:
    """Build a predicate for keys that, based on a sample, fill at least half of an average partition.

    At most about ``2 * num_partitions`` keys qualify.
    """
    [field] = keys_df.schema
    sample_df = keys_df.sample(
        fraction=min(1.0, _SAMPLES_PER_PARTITION * num_partitions / max(row_count, 1)),
        seed=0,
    )
    skewed_df = (
        sample_df.dropna()
        .groupBy(field.name)
        .count()
        .filter(col("count") >= _SAMPLES_PER_PARTITION / 2)
    )
    # Collect keys as strings because Spark would interpret a Python datetime in the session time zone.
    skewed_keys = skewed_df.select(col(field.name).cast("string")).collect()
    return col(field.name).isin(
        [lit(value).cast(field.dataType) for (value,) in skewed_keys]
    )


def cluster_by_key(
    tables: Mapping[str, DataFrame], key: str, path: str, buckets: int | None = None
) -> dict[str, ClusteredTable]:
    """Write the tables identically bucketed and sorted by ``key``, atomically replacing the previous version."""
    keys_df = reduce(DataFrame.union, (table.select(key) for table in tables.values()))
    spark = keys_df.sparkSession
    row_count = keys_df.count()
    buckets = buckets or min(
        _MAX_BUCKETS,
        max(spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_BUCKET),
    )
    is_overflow = col(key).isNull() | _is_skewed_key(keys_df, row_count, buckets)
    version_log = VersionLog(spark, f"{path}/versions")
    schemas = {
        name: table.schema.toNullable().toDDL() for name, table in tables.items()
    }
    previous_version = version_log.latest()
    layout = _LayoutMetadata(
        previous_version["number"] + 1, uuid.uuid4().hex, key, buckets, schemas
    )

    def write_table(name: str) -> None:
        table_path = layout.folder(spark, path, name)
        # Spark uses the same hash for partitioning and bucketing, so each task writes one file.
        writer = (
            tables[name]
            .filter(~is_overflow)
            .repartition(buckets, key)
            .write.bucketBy(buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            layout.catalog_name(name), format="parquet", path=f"{table_path}/bucketed"
        )
        tables[name].filter(is_overflow).hint("rebalance").write.parquet(
            f"{table_path}/overflow"
        )

    run_concurrently(spark, write_table, tables)
    version_log.publish(asdict(layout))
    for name in previous_version.get("columns", ()):
        # The tables are external, so this removes their catalog entries but keeps the data files.
        spark.sql(
            f"DROP TABLE IF EXISTS `{_LayoutMetadata(**previous_version).catalog_name(name)}`"
        )
    return read_clustered_tables(spark, path)


def read_clustered_tables(spark: SparkSession, path: str) -> dict[str, ClusteredTable]:
    """Read the latest tables that ``cluster_by_key`` wrote to ``path``, even from another session or catalog."""
    latest_version = VersionLog(spark, f"{path}/versions").latest()
    if latest_version["number"] == 0:
        raise FileNotFoundError(f"no clustered tables at {path}")
    layout = _LayoutMetadata(**latest_version)

    def read_table(name: str) -> ClusteredTable:
        table = layout.catalog_name(name)
        table_path = layout.folder(spark, path, name)
        # Register the table because Spark reads bucketing metadata only from the catalog.
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{table}` ({layout.columns[name]}) USING parquet "
            f"CLUSTERED BY (`{layout.key}`) SORTED BY (`{layout.key}`) INTO {layout.buckets} BUCKETS "
            "LOCATION {location}",
            location=f"{table_path}/bucketed",
        )
        return ClusteredTable(
            spark.table(table),
            spark.read.schema(layout.columns[name]).parquet(f"{table_path}/overflow"),
        )

    return {name: read_table(name) for name in layout.columns}


def cluster_by_range(
    rows: DataFrame, sort_column: str, path: str, files: int | None = None
) -> DataFrame:
    """Write sorted files with non-overlapping ``sort_column`` ranges, enabling data skipping for range filters.

    By default, the file count scales with the row count so that each task sorts a bounded amount of data.
    Heavily duplicated rows are collapsed to one row and a count before the shuffle, then expanded on write.
    """
    skew_split = Shares.of(rows, rows.columns)
    frequent_df = skew_split.frequent.groupBy(*rows.columns).agg(
        count("*").alias("_copies")
    )
    infrequent_df = skew_split.ordinary.withColumn("_copies", lit(1))
    partitioned_df = frequent_df.union(infrequent_df).repartitionByRange(
        files or skew_split.tasks, sort_column
    )
    num_copies = col("_copies")
    chunk_start = col("_first")
    expanded_df = (
        partitioned_df.sortWithinPartitions(sort_column)
        .withColumn(
            "_first", explode(sequence(lit(1), num_copies, lit(_COPIES_PER_ARRAY)))
        )
        .withColumn(
            "_copy",
            explode(
                sequence(
                    chunk_start, least(chunk_start + _COPIES_PER_ARRAY - 1, num_copies)
                )
            ),
        )
    )
    return overwrite_table(expanded_df.select(*rows.columns), path)


def cluster_by_session(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sessions, pageviews and orders clustered by session ID, and return row counts per session."""
    shop = Shop(spark, data_dir)
    tables = {
        "website_sessions": shop.sessions,
        "website_pageviews": shop.views,
        "shop_orders": shop.orders,
    }
    clustered_tables = cluster_by_key(
        tables, SESSION_ID, resolve_output_dir(spark, "by-session", output_dir)
    )
    tables_by_metric = dict(
        zip(("session_rows", "pageview_rows", "order_rows"), clustered_tables.values())
    )
    bucketed_counts = _count_rows_per_session(
        {name: table.bucketed for name, table in tables_by_metric.items()}
    )
    return bucketed_counts.union(
        _count_rows_per_session(
            {name: table.overflow for name, table in tables_by_metric.items()}
        )
    )


def _count_rows_per_session(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = (
        table.dropna(subset=SESSION_ID).groupBy(SESSION_ID).agg(count("*").alias(name))
        for name, table in tables.items()
    )
    return reduce(
        lambda left, right: left.join(right, SESSION_ID, "full"), counts
    ).fillna(0, list(tables))


def cluster_pageviews_by_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pageviews clustered by ``created_at``, and return a daily summary of the output."""
    clustered_df = cluster_by_range(
        Shop(spark, data_dir).views,
        "created_at",
        resolve_output_dir(spark, "by-time", output_dir),
    )
    return clustered_df.groupBy(date_of().alias("view_date")).agg(
        count("*").alias("pageview_rows"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.min(VIEW_ID).alias("min_pageview_id"),
        F.max(VIEW_ID).alias("max_pageview_id"),
    )
