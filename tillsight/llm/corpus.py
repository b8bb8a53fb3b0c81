"""Corpus table readers and column expressions shared by the text operators."""

import os
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    xxhash64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def empty_if_null(col_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(col_name), lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal as one expression instead of one per element. Takes numbers or comma-free strings."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def pack_other_columns(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a struct to avoid name collisions with intermediate columns."""
    return struct(
        *(
            col("`{}`".format(name.replace("`", "``")))
            for name in df.drop(*excluded_cols).columns
        )
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` documents, sampled by id hash.

    Labels other than 0 and 1 are ignored. Duplicate ids resolve to the maximum label and the maximum text.
    The sample does not depend on how the inputs are partitioned.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", empty_if_null("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
