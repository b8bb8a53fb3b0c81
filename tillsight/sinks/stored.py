"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new directory under ``data/`` and becomes visible once a numbered commit record under
``versions/`` references it. That record also tracks the applied batch, which makes replays idempotent.
No files are overwritten or deleted. A table supports one writer at a time; on a conflict, the later commit fails.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from tillsight.plans.joins import semi_join, anti_join
from tillsight.plans.lineage import materialize
from tillsight.plans.pruning import Cover
from tillsight.plans.shares import deduplicate, get_new_rows
from tillsight.sinks.folders import Folder, VersionLog
from tillsight.sinks.partitions import RANGE_COLUMN, Partition, assign_range_partitions

_LOG = logging.getLogger(__name__)
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
    },
}


@dataclass(frozen=True)
class Batch:
    """Identifies a batch of rows. Batches from the same feed are applied in ascending ``number`` order."""

    feed: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    """A table snapshot. Partitions refer to directories under ``data/``, never to individual files."""

    number: int = 0
    file_format: str = "parquet"
    schema: dict | None = None
    partitions: list[Partition] = field(default_factory=list)
    # Last applied batch number per feed.
    progress: dict[str, int] = field(default_factory=dict)
    # The last batch's feed, the partitions it wrote and, if since compacted, the partitions it left unchanged.
    last_feed: str | None = None
    added: list[Partition] = field(default_factory=list)
    compacted: list[Partition] | None = None

    @property
    def kept(self) -> list[Partition]:
        """The partitions that the last batch left unchanged."""
        return (
            sorted(set(self.partitions) - set(self.added))
            if self.compacted is None
            else self.compacted
        )

    def has_applied(self, batch: Batch) -> bool:
        return batch.number <= self.progress.get(batch.feed, -1)


class StoredTable:
    """A versioned Parquet or JSON Lines table stored in a directory.

    The first column of any ``key`` argument must be an id, date or timestamp. The table is range-partitioned
    on that column, so a batch reads only the partitions that may contain its keys.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._versions = VersionLog(spark, f"{path}/versions")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def has_applied(self, batch: Batch) -> bool:
        """Return whether the batch has already been applied."""
        return self._current().has_applied(batch)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._load(self._current().partitions)

    def folders(self) -> list[str]:
        """Return the current snapshot's data directories, for use by external readers."""
        return [
            f"{self.path}/data/{partition.path}"
            for partition in self._current().partitions
        ]

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        file_format: str = "parquet",
        key: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``rows`` and reset the record of previously applied batches."""
        progress = {batch.feed: batch.number} if batch else {}
        base = _Version(
            self._current().number,
            file_format,
            rows.schema.jsonValue(),
            progress=progress,
        )
        self._publish(base, partitions=self._write(rows, base, key))

    def append(self, rows: DataFrame, batch: Batch) -> None:
        """Append the rows without deduplication."""
        base = self._current()
        if not base.has_applied(batch):
            self._apply(base, rows, (), base.partitions, batch)

    def append_unseen(self, rows: DataFrame, key: Sequence[str], batch: Batch) -> None:
        """Deduplicate and append rows whose key is not yet in the table. Rows with equal keys must be identical."""
        base = self._current()
        if base.has_applied(batch):
            return
        key_ranges = Cover.of(rows, key[0]) if base.partitions else None
        candidate_partitions = [
            partition for partition in base.partitions if partition.may_hold(key_ranges)
        ]
        if candidate_partitions:
            new_rows = get_new_rows(
                rows, self._load(candidate_partitions).filter(key_ranges.holds()), key
            )
        else:
            new_rows = deduplicate(rows)
        self._apply(base, new_rows, key, base.partitions, batch)

    def rows_like(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the stored rows that match any of ``rows`` on ``key``."""
        return semi_join(self._near(self._current().partitions, rows, key), rows, key)

    def last_batch(self) -> Batch | None:
        """Return the most recently appended or merged batch, if any."""
        version = self._current()
        return (
            None
            if version.last_feed is None
            else Batch(version.last_feed, version.progress[version.last_feed])
        )

    def last_added(self) -> DataFrame:
        """Return the rows added by the last ``append_unseen``."""
        return self._load(self._current().added)

    def earlier_rows(self, key: Sequence[str]) -> DataFrame:
        """Return the rows that predate the last ``append_unseen`` and match any row it added on ``key``."""
        version = self._current()
        if not any(
            old.may_overlap(new) for old in version.kept for new in version.added
        ):
            return self._load([])
        added = self._load(version.added)
        return semi_join(self._near(version.kept, added, key), added, key)

    def merge(
        self,
        changes: DataFrame,
        key: Sequence[str],
        aggregate_fn: Callable[[DataFrame], DataFrame],
        batch: Batch,
    ) -> None:
        """Merge changes into the table. ``aggregate_fn`` reduces any mix of changes and table rows to table rows."""
        self._rewrite(
            aggregate_fn(changes),
            key,
            lambda existing, incoming: aggregate_fn(existing.unionByName(incoming)),
            batch,
        )

    def upsert(self, changes: DataFrame, key: Sequence[str], batch: Batch) -> None:
        """Insert the changes, replacing all existing rows with matching keys."""

        def replace_matching_rows(
            existing: DataFrame, incoming: DataFrame
        ) -> DataFrame:
            return anti_join(existing, incoming, key).unionByName(incoming)

        self._rewrite(changes, key, replace_matching_rows, batch)

    def compact(self, key: Sequence[str]) -> None:
        """Compact small files by rewriting the table in key order. Rows and applied batches are unchanged."""
        base = self._current()
        self._publish(
            base,
            partitions=self._write(self._load(base.partitions), base, key),
            compacted=base.kept,
        )

    def superseded_folders(self) -> list[str]:
        """Return unreferenced data directories, which a retention job can delete while no writer is running."""
        version = self._current()
        referenced_dirs = {
            partition.path.split("/")[0]
            for partition in version.partitions + version.kept + version.added
        }
        all_dirs = Folder(self._spark, f"{self.path}/data").names()
        return [
            f"{self.path}/data/{name}"
            for name in all_dirs
            if name not in referenced_dirs
        ]

    def _rewrite(
        self,
        changes: DataFrame,
        key: Sequence[str],
        update_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch,
    ) -> None:
        """Rewrite only the partitions that contain a changed key, using ``update_fn(existing, changes)``."""
        base = self._current()
        if base.has_applied(batch):
            return
        if not base.partitions:
            self._apply(base, changes, key, [], batch)
            return
        changes = materialize(changes)
        partition_path = regexp_extract(
            "_metadata.file_path", f"([^/]+(?:/{RANGE_COLUMN}=[^/]+)?)/[^/]+$", 1
        ).alias("folder")
        candidates = self._near(base.partitions, changes, key).select(
            *key, partition_path
        )
        affected_paths = {
            row.folder
            for row in semi_join(candidates, changes, key)
            .select("folder")
            .distinct()
            .collect()
        }
        affected_partitions = {
            partition
            for partition in base.partitions
            if partition.path in affected_paths
        }
        existing = self._load(sorted(affected_partitions))
        updated = update_fn(existing, changes) if affected_partitions else changes
        self._apply(
            base,
            updated.select(*existing.columns),
            key,
            sorted(set(base.partitions) - affected_partitions),
            batch,
        )

    def _current(self) -> _Version:
        record = self._versions.latest()
        partition_lists = {
            name: record[name]
            for name in ("partitions", "added", "compacted")
            if record.get(name)
        }
        return _Version(
            **record
            | {
                name: [Partition(*entry) for entry in entries]
                for name, entries in partition_lists.items()
            }
        )

    def _near(
        self, partitions: Sequence[Partition], rows: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        key_ranges = Cover.of(rows, key[0])
        return self._load(
            [partition for partition in partitions if partition.may_hold(key_ranges)]
        ).filter(key_ranges.holds())

    def _load(self, partitions: Sequence[Partition]) -> DataFrame:
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        reader = self._spark.read.schema(StructType.fromJson(version.schema)).options(
            **_FORMAT_OPTIONS[version.file_format]
        )
        return reader.load(
            [f"{self.path}/data/{partition.path}" for partition in partitions],
            version.file_format,
        )

    def _apply(
        self,
        base: _Version,
        rows: DataFrame,
        key: Sequence[str],
        unchanged: list[Partition],
        batch: Batch,
    ) -> None:
        added = self._write(rows, base, key)
        self._publish(
            base,
            schema=rows.schema.jsonValue(),
            partitions=unchanged + added,
            progress=base.progress | {batch.feed: batch.number},
            last_feed=batch.feed,
            added=added,
            compacted=None,
        )

    def _write(
        self, rows: DataFrame, base: _Version, key: Sequence[str]
    ) -> list[Partition]:
        write_dir = uuid.uuid4().hex
        save_args = (f"{self.path}/data/{write_dir}", base.file_format)
        options = _FORMAT_OPTIONS[base.file_format]
        if not key:
            rows.write.options(**options).save(*save_args)
            return [Partition(write_dir)]
        bucketed, partitions = assign_range_partitions(
            materialize(rows),
            key[0],
            sum(old.rows or 0 for old in base.partitions),
            write_dir,
        )
        if partitions:
            sorted_rows = bucketed.hint("rebalance", RANGE_COLUMN).sortWithinPartitions(
                RANGE_COLUMN, key[0]
            )
            sorted_rows.write.options(**options).partitionBy(RANGE_COLUMN).save(
                *save_args
            )
        return partitions

    def _publish(self, base: _Version, **overrides) -> None:
        self._versions.publish(asdict(base) | overrides | {"number": base.number + 1})
        _LOG.info("%s is now at version %d", self.path, base.number + 1)


def overwrite_table(
    rows: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads the result."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows, file_format=file_format)
    return table.read()
