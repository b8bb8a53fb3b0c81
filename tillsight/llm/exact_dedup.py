"""Streaming exact deduplication using only built-in operators.

A streaming aggregation tracks the id and file location of the retained row for every digest seen. The state is
stored in RocksDB, holds no text and never expires, so duplicates are detected however late they arrive.
A repeated digest could be a hash collision, so the retained text is looked up by its location and compared.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    when,
    xxhash64,
)

from tillsight.llm.corpus import empty_if_null, pack_other_columns
from tillsight.plans.joins import materialize_ids, join_summary
from tillsight.plans.lineage import materialize
from tillsight.session import ROCKSDB_STATE_SETTINGS, with_settings
from tillsight.sinks.folders import resolve_output_dir
from tillsight.sinks.stored import StoredTable
from tillsight.sources.tables import stream_files
from tillsight.streaming.runner import run_available_now

DigestFunction = Callable[[Column], Column]

_ADDED_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")
# Each run processes the available data and stops, so state stores need not stay loaded on the executors.
_STATE_SETTINGS = ROCKSDB_STATE_SETTINGS | {
    "spark.sql.streaming.stateStore.unloadOnCommit": "true"
}


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def mark_exact_duplicates(
    spark: SparkSession,
    path: str,
    state_dir: str | None = None,
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Read a Parquet file or directory and add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to each row.

    Among rows with byte-identical ``text``, the one with the largest ``doc_id`` is kept. Reuse the same
    ``state_dir`` across runs to update the state incrementally from new files only.

    Null text is treated as empty. Null ids rank lowest. Exactly one of any tied rows is kept, and all of them
    count toward the group size. The added columns overwrite existing columns of the same name, and other
    columns pass through. Empty input returns no rows.
    """
    marked = _compute_dedup_decisions(
        spark,
        path,
        resolve_output_dir(spark, "exact-dedup", state_dir),
        digest,
        _ADDED_COLUMNS,
    )
    return marked.select(
        "row.*", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows ``mark_exact_duplicates`` keeps, unchanged. Input is staged on disk for streaming and lookup."""
    spark = documents.sparkSession
    state_dir = resolve_output_dir(spark, "exact-dedup", None)
    documents.write.parquet(f"{state_dir}/arrivals", compression="zstd")
    return (
        _compute_dedup_decisions(spark, f"{state_dir}/arrivals", state_dir, sha256, ())
        .filter("kept")
        .select("row.*")
    )


def _with_digest_and_location(
    df: DataFrame, digest: DigestFunction, excluded_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Return each Parquet row with its text ``digest`` and an ``entry`` struct of id, file path and row index."""
    metadata = df.metadataColumn("_metadata")
    entry = struct(
        "doc_id", *(metadata[name].alias(name) for name in ("file_path", "row_index"))
    )
    return df.select(
        digest(empty_if_null("text")).alias("digest"),
        entry.alias("entry"),
        pack_other_columns(df, *excluded_cols).alias("row"),
    )


def _update_digest_index(
    documents: DataFrame, path: str, state_dir: str, digest: DigestFunction
) -> DataFrame:
    """Update the streaming state from new files and return each repeated digest with its retained entry, ``keeper``."""
    spark = documents.sparkSession
    stream = stream_files(spark, path, documents.schema)
    state = (
        _with_digest_and_location(stream, digest)
        .groupBy("digest")
        .agg(F.max("entry").alias("keeper"), count("*").alias("rows"))
    )
    sink = StoredTable(spark, f"{state_dir}/hits")
    with with_settings(spark, _STATE_SETTINGS):
        changelog = run_available_now(
            state.filter(col("rows") > 1), state_dir, sink.append, sink, "update"
        )
    return changelog.groupBy("digest").agg(F.max("keeper").alias("keeper"))


def _compute_dedup_decisions(
    spark: SparkSession,
    path: str,
    state_dir: str,
    digest: DigestFunction,
    excluded_cols: tuple[str, ...],
) -> DataFrame:
    documents = spark.read.parquet(path)
    index = materialize(_update_digest_index(documents, path, state_dir, digest))
    keyed = _with_digest_and_location(documents, digest, excluded_cols).withColumn(
        "key", xxhash64("digest")
    )
    duplicate_keys = materialize_ids(
        index.select(xxhash64("digest").alias("key")), "key"
    )
    unique_rows = keyed.join(duplicate_keys, "key", "left_anti").withColumns(
        {"last": col("entry"), "group_size": lit(1)}
    )
    return unique_rows.unionByName(
        _resolve_duplicate_groups(
            keyed.join(duplicate_keys, "key", "left_semi"), index
        ),
        allowMissingColumns=True,
    ).select(
        "row",
        "digest",
        col("last.doc_id").alias("keep_id"),
        col("group_size").cast("long"),
        (col("entry") == col("last")).alias("kept"),
    )


def _resolve_duplicate_groups(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``group_size`` and the group's maximum entry as ``last``. Hash collisions are resolved by comparing bytes."""
    candidates = materialize(
        candidates.withColumn("number", monotonically_increasing_id())
    )
    members = materialize(_assign_duplicate_groups(candidates, index))
    groups = members.groupBy("group").agg(
        F.max("entry").alias("last"), count("*").alias("group_size")
    )
    return candidates.join(
        join_summary(members, groups, "group").select("number", "last", "group_size"),
        "number",
    )


def _assign_duplicate_groups(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Assign each candidate a ``group`` key: its digest, plus its bytes if they differ from the retained row's.

    Retained rows are identified without their text, so each text is sent to the comparison only once.
    """
    retained_ids = materialize_ids(
        candidates.join(
            index.withColumnRenamed("keeper", "entry"), ["digest", "entry"]
        ),
        "number",
    )
    marked = candidates.join(
        retained_ids.withColumn("is_keeper", lit(True)), "number", "left"
    )
    text_bytes = empty_if_null("row.text").cast("binary")
    retained_texts = marked.filter("is_keeper").select(
        "digest", text_bytes.alias("kept_bytes")
    )
    candidate_texts = marked.select(
        "number",
        "digest",
        "entry",
        when(isnull("is_keeper"), text_bytes).alias("bytes"),
    )
    mismatched_bytes = when(
        ~col("bytes").eqNullSafe(col("kept_bytes")), col("bytes")
    ).alias("unlike")
    return candidate_texts.join(retained_texts, "digest", "left").select(
        "number", "entry", struct("digest", mismatched_bytes).alias("group")
    )
