from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.comparison import assert_same_rows
from tests.tasks import work_done
from tillsight.plans.lineage import reusing
from tillsight.session import get_checkpoint_dir
from tillsight.sinks.folders import resolve_output_dir
from tillsight.sinks.staging import register_temp_view
from tillsight.sinks.stored import Batch, StoredTable


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "a table"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id long, value string")


def test_temp_view_is_cached_until_replaced(spark):
    original_df = spark.range(3)
    register_temp_view(original_df, "staged_ids")
    assert (
        "Scan In-memory table"
        in spark.sql("EXPLAIN SELECT max(id) FROM staged_ids").first().plan
    )
    register_temp_view(spark.range(5), "staged_ids")
    assert (
        spark.table("staged_ids").count() == 5
        and not original_df.storageLevel.useMemory
    )


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    assert resolve_output_dir(spark, "job", None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert resolve_output_dir(spark, "job", None) != resolve_output_dir(
        spark, "job", None
    )
    assert resolve_output_dir(spark, "job", "/given") == "/given"


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_write_conflict_raises_and_preserves_first_commit(
    spark, table, pairs, monkeypatch
):
    table.replace(pairs((1, "first")))
    original_write = table._write

    def write_after_concurrent_commit(*args):
        StoredTable(spark, table.path).append_unseen(
            pairs((2, "faster")), ["id"], Batch("faster")
        )
        table.read()
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append_unseen(pairs((3, "slower")), ["id"], Batch("slower"))
    assert_same_rows(table.read(), [(1, "first"), (2, "faster")])


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100).filter(
        when(col("id") == 99, raise_error("bad row")).isNull()
    )
    with pytest.raises(Exception, match="bad row"):
        table.replace(failing_df)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="bad row"):
        table.replace(failing_df)
    assert_same_rows(StoredTable(spark, table.path).read(), [(0,), (1,)])


def test_replace_preserves_previous_snapshot_for_existing_readers(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (2, 5)
    [superseded_dir] = table.superseded_folders()
    assert all(Path(superseded_dir).name in path for path in snapshot_df.inputFiles())


def test_append_deduplicates_and_is_idempotent(table, pairs):
    table.append_unseen(
        pairs((1, "a"), (1, "a"), (2, None)), ["id", "value"], Batch("feed", 0)
    )
    for _ in range(2):
        table.append_unseen(
            pairs((2, None), (3, "c"), (3, "c")), ["id", "value"], Batch("feed", 1)
        )
        assert_same_rows(table.last_added(), [(3, "c")])
    table.append_unseen(pairs((1, "a")), ["id", "value"], Batch("other feed"))
    assert table.last_added().isEmpty() and table.last_batch() == Batch("other feed")
    assert_same_rows(table.read(), [(1, "a"), (2, None), (3, "c")])


def test_upsert_rewrites_only_affected_partitions(spark, table, pairs):
    table.replace(spark.range(16_000).withColumn("value", lit("old")), key=["id"])
    original_dirs = set(table.folders())
    changes = [(0, "new"), (15_999, "new"), (20_000, "new"), (None, "new")]
    table.upsert(pairs(*changes), ["id"], Batch("feed"))
    table.upsert(pairs((None, "new"), (-(2**63), "new")), ["id"], Batch("feed", 1))
    table.upsert(pairs(), ["id"], Batch("feed", 2))
    assert (len(original_dirs), len(original_dirs & set(table.folders()))) == (4, 2)
    assert_same_rows(
        table.read(),
        changes + [(-(2**63), "new")] + [(id_, "old") for id_ in range(1, 15_999)],
    )


@pytest.mark.parametrize("first_id", [0, 2**60])
def test_batch_with_late_row_prunes_unrelated_partitions(spark, table, pairs, first_id):
    history_df = spark.range(first_id, first_id + 100_000).withColumn("value", lit("a"))
    table.append_unseen(history_df, ["id"], Batch("feed"))
    batch = [(first_id + offset, "b") for offset in (12_345, 99_999, 100_000)]
    table.append_unseen(pairs(*batch), ["id", "value"], Batch("feed", 1))
    existing_df = table.earlier_rows(["id"])
    assert_same_rows(existing_df, [(id_, "a") for id_, _ in batch[:2]])
    assert (len(table.folders()), len(existing_df.inputFiles())) == (10 + 1, 2 + 1)
    assert ".parquet" not in Path(table.path, "versions", "00000002.json").read_text()


def test_append_skips_join_when_key_ranges_do_not_overlap(spark, table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table.append_unseen(spark.range(1000), ["id"], Batch("feed"))
    with work_done(spark) as metrics:
        table.append_unseen(spark.range(1000, 101_000), ["id"], Batch("feed", 1))
        assert table.earlier_rows(["id"]).isEmpty()
    # One shuffle to deduplicate and one for the range-partitioned write.
    assert metrics["rows_shuffled"] // 100_000 == 2
    assert table.read().count() == 101_000


@pytest.mark.parametrize("shared_id", [None, 5])
def test_append_deduplicates_batches_overlapping_only_on_null_or_boundary_key(
    table, pairs, shared_id
):
    table.append_unseen(
        pairs((1, "a"), (5, "b"), (shared_id, "a")), ["id", "value"], Batch("feed")
    )
    table.append_unseen(
        pairs(*[(shared_id, "a"), (shared_id, None), (9, "a")] * 2),
        ["id", "value"],
        Batch("feed", 1),
    )
    assert_same_rows(table.last_added(), [(shared_id, None), (9, "a")])
    assert_same_rows(
        table.earlier_rows(["id"]),
        [(None, "a")] if shared_id is None else [(5, "a"), (5, "b")],
    )


def test_append_skips_existing_rows_when_table_is_cached(table, pairs):
    table.append_unseen(pairs((1, "a")), ["id"], Batch("feed"))
    with reusing(table.read()):
        table.append_unseen(pairs((1, "a"), (2, "b")), ["id"], Batch("feed", 1))
    assert_same_rows(table.last_added(), [(2, "b")])


def test_compaction_preserves_rows_and_batch_progress(table, pairs):
    for batch_id in range(3):
        table.append_unseen(pairs((batch_id, "a")), ["id"], Batch("feed", batch_id))
    table.compact(["id"])
    assert len(table.read().inputFiles()) == 1 and table.read().count() == 3
    assert table.has_applied(Batch("feed", 2)) and not table.has_applied(
        Batch("feed", 3)
    )
    assert_same_rows(table.last_added(), [(2, "a")])
