"""A table that is updated incrementally from each batch's new rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.sinks.stored import Batch, StoredTable


class IncrementalTable:
    """A ``table`` derived from ``seen``, a deduplicated log of all input rows.

    Each batch first appends its new rows to the log, so redelivered rows are never counted twice. Then
    ``update_fn(seen, table, batch)`` applies ``seen.last_added()`` to the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        table_name: str,
        dedup_key: Sequence[str],
        update_fn: Callable[[StoredTable, StoredTable, Batch], None],
    ):
        self.seen = StoredTable(spark, f"{output_dir}/seen")
        self.table = StoredTable(spark, f"{output_dir}/{table_name}")
        self._row_key = dedup_key
        self._update = update_fn

    def apply(self, df: DataFrame, batch: Batch) -> None:
        """Apply a batch, first recovering any batch that was logged but not yet applied to the table."""
        self._finish_last_batch()
        self.seen.append_unseen(df, self._row_key, batch)
        self._finish_last_batch()

    def _finish_last_batch(self) -> None:
        batch = self.seen.last_batch()
        if batch is not None and not self.table.has_applied(batch):
            self._update(self.seen, self.table, batch)
