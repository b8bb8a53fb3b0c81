import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, left, length, lit

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    create_documents_df,
)
from tests.tasks import work_done
from tillsight.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    sha256,
)
from tillsight.plans import joins


def write_parquet_file(directory, filename, rows):
    directory.mkdir(exist_ok=True)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        directory / filename,
    )


def compute_expected_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (doc_id, text, ids[0], len(ids), rank == 0)
            for rank, doc_id in enumerate(ids)
        )


def assert_duplicates_marked(result_df, rows):
    actual_df = result_df.select(
        "doc_id", coalesce("text", lit("")), "keep_id", "group_size", "kept"
    )
    assert_same_rows(actual_df, list(compute_expected_duplicates(rows)))


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda text: left(sha256(text), lit(1))],
    ids=["sha256", "colliding"],
)
def test_only_byte_identical_texts_are_duplicates(spark, tmp_path, digest):
    duplicates = [(1000 + i, "the same") for i in range(300)]
    rows = (
        make_edge_case_rows()
        + duplicates
        + [(50, "The same"), (51, "the same "), (None, "one"), (None, "x"), (None, "x")]
    )
    write_parquet_file(tmp_path / "in", "first.parquet", rows[::2])
    write_parquet_file(tmp_path / "in", "second.parquet", rows[1::2])
    assert_duplicates_marked(
        mark_exact_duplicates(spark, str(tmp_path / "in"), digest=digest), rows
    )


def test_state_survives_failure_and_detects_late_duplicates(spark, tmp_path, power_cut):
    early_rows = [(1, "a"), (9, "b"), (3, "c"), (4, "c")]
    late_rows = [(7, "a"), (2, "b"), (8, "d")]
    args = spark, str(tmp_path / "in"), str(tmp_path / "state")
    write_parquet_file(tmp_path / "in", "early.parquet", early_rows)
    assert_duplicates_marked(mark_exact_duplicates(*args), early_rows)
    write_parquet_file(tmp_path / "in", "late.parquet", late_rows)
    with power_cut(1):
        mark_exact_duplicates(*args)
    assert_duplicates_marked(mark_exact_duplicates(*args), early_rows + late_rows)

    checkpoint = tmp_path / "state/checkpoint"
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets/1").read_text()
    assert "early.parquet" not in (checkpoint / "sources/0/1").read_text()
    state = {
        row.key.digest: row.value
        for row in spark.read.format("statestore").load(str(checkpoint)).collect()
    }
    (doc_id, file_path, row_index), row_count = state[hashlib.sha256(b"b").hexdigest()]
    assert (len(state), doc_id, file_path.rpartition("/")[2], row_index, row_count) == (
        4,
        9,
        "early.parquet",
        1,
        2,
    )


def test_shuffles_duplicate_text_once_and_scans_corpus_three_times(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Use synthetic random hex strings, which shuffle compression cannot shrink.
    texts = [random.Random(seed).randbytes(10_000).hex() for seed in range(50)]
    rows = list(enumerate(texts * 2 + [f"alone {i}" for i in range(900)]))
    write_parquet_file(tmp_path / "in", "all.parquet", rows)
    with work_done(spark) as metrics:
        marked_df = mark_exact_duplicates(spark, str(tmp_path / "in"))
        assert (
            sum(row.kept for row in marked_df.select("doc_id", "kept").collect()) == 950
        )
    assert metrics["bytes_shuffled"] < 1.25 * sum(len(text) for _, text in rows)
    assert metrics["rows_read"] < 4 * len(rows)


def test_marks_null_and_duplicate_rows_without_broadcast_joins(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    rows = [
        (None, None),
        (1, ""),
        (2, None),
        (None, "x"),
        (3, "a"),
        (3, "b"),
        (4, "ab"),
        (4, "ab"),
    ]
    for filename in ("first.parquet", "again.parquet"):
        write_parquet_file(tmp_path / "in", filename, rows)
    assert_duplicates_marked(
        mark_exact_duplicates(spark, str(tmp_path / "in"), digest=length), rows * 2
    )


def test_retained_rows_are_unchanged(spark):
    extra_columns = (*CONFLICTING_COLUMNS, "kept")
    docs_df = create_documents_df(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "b"), (4, "b")], extra_columns
    )
    result_df = drop_exact_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df,
        [(2, "a", *extra_columns), (3, None, *extra_columns), (4, "b", *extra_columns)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
