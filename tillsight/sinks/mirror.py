"""A typed table that replicates a document store collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillsight.plans.joins import anti_join
from tillsight.plans.lineage import materialize
from tillsight.sinks.stored import Batch, StoredTable
from tillsight.sources.documents import (
    Collection,
    accepted_versions,
    latest_versions,
    parse_documents,
    rejected_lines,
)

_PROVENANCE_TYPES = {
    "_id": "string",
    "source_line_id": "bigint",
    "source_exported_at": "timestamp_ntz",
}


class CollectionMirror:
    """Stores the latest version of each document in ``table`` and malformed lines in ``quarantine``.

    Each row records its source export, so a late-arriving older version never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, output_dir: str, collection: Collection):
        self.table = StoredTable(spark, f"{output_dir}/{collection.table}")
        self.quarantine = StoredTable(spark, f"{output_dir}/quarantine")
        self._collection = collection

    def start_from(self, initial_df: DataFrame) -> None:
        """Seed the table if it does not exist. Any exported version overrides the matching seed row."""
        if not self.table.exists():
            null_provenance = {
                name: lit(None).cast(data_type)
                for name, data_type in _PROVENANCE_TYPES.items()
            }
            self.table.replace(
                initial_df.withColumns(null_provenance), key=[self._collection.key]
            )

    def apply(self, lines: DataFrame, batch: Batch) -> None:
        """Upsert a batch of export lines. Replaying a batch, or any of its lines, has no effect."""
        if self.table.has_applied(batch):
            return
        collection = self._collection
        key = [self._collection.key]
        parsed = materialize(parse_documents(lines, collection))
        self.quarantine.append_unseen(rejected_lines(parsed), ["line_id"], batch)
        updates = materialize(
            latest_versions(accepted_versions(parsed, collection), collection)
        )
        if self.table.exists():
            # Keep only versions newer than the stored ones to avoid unnecessary partition rewrites.
            existing = self.table.rows_like(updates, key)
            latest = latest_versions(existing.unionByName(updates), collection)
            updates = anti_join(latest, existing, [*key, "source_line_id"])
        self.table.upsert(updates, key, batch)
