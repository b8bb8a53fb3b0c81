"""Normalization of inconsistently spelled traffic tags.

The reports match strings exactly, so ``GSearch`` differs from ``gsearch``, and a precomposed accented letter differs
from its decomposed form. Pass them sessions from ``with_clean_tags`` to group these variants together.
"""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    length,
    lower,
    octet_length,
    trim,
    when,
)

from tillsight.plans.lineage import materialize_to_parquet

TAG_COLUMNS = ("utm_source", "utm_campaign", "device_type")


def _normalize_tag(tag: str) -> Column:
    """Trim and lowercase a tag, converting empty strings and the string "null" to null."""
    text = lower(trim(tag))
    return when(~text.isin("", "null"), text)


def _normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC. Spark has no built-in for this, so the UDF is applied only to distinct values."""

    @arrow_udf("string")
    def to_nfc(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                value and unicodedata.normalize("NFC", value)
                for value in values.to_pylist()
            ],
            pa.string(),
        )

    return to_nfc(text)


def with_clean_tags(sessions: DataFrame) -> DataFrame:
    """Normalize each session's source, campaign and device tags."""
    cleaned = sessions.withColumns({tag: _normalize_tag(tag) for tag in TAG_COLUMNS})
    tag_values = cleaned.select(explode(array(*TAG_COLUMNS)).alias("tidy"))
    non_ascii = tag_values.filter(length("tidy") < octet_length("tidy")).distinct()
    nfc_lookup = materialize_to_parquet(
        non_ascii.withColumn("composed", _normalize_nfc(col("tidy")))
    )
    for tag in TAG_COLUMNS:
        joined = cleaned.join(nfc_lookup.withColumnRenamed("tidy", tag), tag, "left")
        cleaned = joined.withColumn(tag, coalesce("composed", tag)).select(
            *sessions.columns
        )
    return cleaned


def misspelled_tags(sessions: DataFrame) -> DataFrame:
    """List tag values that normalization would change, with session counts and time ranges to trace them to a link."""
    cleaned_to = _normalize_nfc(_normalize_tag("stored_as")).alias("cleaned_to")
    return (
        sessions.unpivot("created_at", list(TAG_COLUMNS), "tag", "stored_as")
        .groupBy("tag", "stored_as")
        .agg(
            count("*").alias("sessions"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .select("tag", "stored_as", cleaned_to, "sessions", "first_at", "last_at")
        .filter(~col("stored_as").eqNullSafe(col("cleaned_to")))
    )
