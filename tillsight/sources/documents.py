"""Parsing of document store exports, one JSON document per line, into typed rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.types import StringType, StructField

from tillsight.functions import json_text
from tillsight.functions.labels import first_match
from tillsight.sources.schemas import SHOP_TABLES


@dataclass(frozen=True)
class Collection:
    """A collection whose documents have a string ``_id`` and the fields of one shop table."""

    table: str

    @property
    def columns(self) -> list[str]:
        return SHOP_TABLES[self.table].fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        """The required fields: the primary key and, if the table has it, ``created_at``."""
        return [name for name in (self.key, "created_at") if name in self.columns]

    @property
    def fields(self) -> list[StructField]:
        return [StructField("_id", StringType()), *SHOP_TABLES[self.table]]


ORDERS = Collection("shop_orders")
SESSIONS = Collection("website_sessions")


def parse_documents(lines: DataFrame, collection: Collection) -> DataFrame:
    """Parse the JSON in ``doc`` into the collection's typed fields and add ``reject_reason``.

    The reason is ``not_object`` if the text is not one complete JSON object, ``bad_<field>`` for the first
    missing or invalid required field, or null otherwise. Rejected lines keep their raw text and have null in every
    typed field. Accepted lines have a null ``doc``; a missing or invalid optional field nulls only that field.
    """
    parsed = col("parsed")
    typed = lines.withColumn(
        "parsed", json_text.parse_object(col("doc"), collection.fields)
    ).withColumns(
        {
            field.name: json_text.get_typed_field(parsed, field)
            for field in collection.fields
        }
    )
    reject_conditions = {"not_object": ~json_text.is_object(parsed)}
    reject_conditions |= {
        f"bad_{name}": col(name).isNull() for name in collection.required
    }
    is_valid = col("reject_reason").isNull()
    return typed.withColumn("reject_reason", first_match(reject_conditions)).select(
        *lines.drop("doc").columns,
        "reject_reason",
        when(~is_valid, col("doc")).alias("doc"),
        *(
            when(is_valid, col(field.name)).alias(field.name)
            for field in collection.fields
        ),
    )


def load_collection(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a shop table's documents from JSON Lines files and parse them with ``parse_documents``."""
    return parse_documents(spark.read.text(path).toDF("doc"), Collection(table))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the export lines to quarantine, with their raw text and reject reason."""
    return parsed.filter(col("reject_reason").isNotNull()).select(
        "line_id", "exported_at", "reject_reason", "doc"
    )


def accepted_versions(parsed: DataFrame, collection: Collection) -> DataFrame:
    """Return the accepted export lines as table rows, with their source line id and export timestamp."""
    return parsed.filter(col("reject_reason").isNull()).select(
        *collection.columns,
        "_id",
        col("line_id").alias("source_line_id"),
        col("exported_at").alias("source_exported_at"),
    )


def latest_versions(versions: DataFrame, collection: Collection) -> DataFrame:
    """Return the most recently exported version for each key, breaking ties by highest line id.

    Rows with no source export rank below all exported versions.
    """
    value_columns = [name for name in versions.columns if name != collection.key]
    latest = max_by(
        struct(*value_columns), struct("source_exported_at", "source_line_id")
    )
    return (
        versions.groupBy(collection.key)
        .agg(latest.alias("newest"))
        .select(collection.key, "newest.*")
    )


def current_documents(lines: DataFrame, collection: Collection) -> DataFrame:
    """Reconstruct the collection's current state from all of its export lines."""
    return latest_versions(
        accepted_versions(parse_documents(lines, collection), collection), collection
    )
