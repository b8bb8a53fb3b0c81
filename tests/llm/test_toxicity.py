import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    create_documents_df,
    generate_text,
)
from tillsight.llm.corpus import in_fold, sample_labelled_documents, read_table
from tillsight.llm.queries import toxicity_scores
from tillsight.llm.toxicity import drop_toxic, toxicity_score, train_toxicity_model

# Insults made up for the test.
INSULTS = ["blorghead", "snarfwit", "quibbletoad"]


def generate_toxic_text(seed: int, insult: str, n_words: int = 100) -> str:
    doc_words = generate_text(seed, n_words).split() + [insult] * (n_words // 30)
    random.Random(seed).shuffle(doc_words)
    return " ".join(doc_words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                generate_toxic_text(n, INSULTS[n % 3])
                if n % 5 == 0
                else generate_text(n, 100)
            ),
        )
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9, 0),
        (9, 0),
    ]
    docs_df = create_documents_df(spark, rows + make_edge_case_rows())
    return train_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_model_generalizes_to_unseen_spellings(model):
    spellings = ["BLORGHEADS!", "snarffwit", "quibbletoed"]
    assert (
        model.scores(pa.array([generate_toxic_text(1, word) for word in spellings]))
        > 0.3
    ).all()
    assert (
        model.scores(pa.array([generate_text(seed, 100) for seed in range(50)])) < 0.1
    ).all()


def test_detects_toxicity_at_end_of_long_text(model):
    assert (
        model.scores(pa.array([generate_text(0, 30_000) + " snarfwit" * 1000]))[0] > 0.5
    )


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark, model):
    clean_rows = make_edge_case_rows()
    docs_df = create_documents_df(
        spark, [*clean_rows, (77, generate_toxic_text(77, "snarfwit"))]
    )
    assert all(
        0 <= score <= 1
        for (score,) in docs_df.select(toxicity_score(docs_df, model)).collect()
    )
    assert_same_rows(
        drop_toxic(docs_df, model), [(*row, *CONFLICTING_COLUMNS) for row in clean_rows]
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, sample_labels, tmp_path
):
    rows = sorted(toxicity_scores(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_rows = [
        row for row in rows if row.held_out and row.doc_id in sample_labels
    ]
    assert (
        np.mean(
            [
                row.predicted == sample_labels[row.doc_id]["toxic"]
                for row in held_out_rows
            ]
        )
        > 0.93
    )

    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = when(in_fold(4, 2), 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), rows)


def test_training_sample_size_is_bounded(spark, sample_dir):
    tables = (read_table(spark, sample_dir, name) for name in ("documents", "labels"))
    assert sample_labelled_documents(*tables, "toxic", 25).count() == 25


def test_empty_training_set_gives_neutral_scores(spark):
    empty_df = create_documents_df(spark, [])
    model = train_toxicity_model(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert model.scores(pa.array([None, "", "anything"])).tolist() == pytest.approx(
        [0.5] * 3
    )
    assert drop_toxic(empty_df, model).isEmpty()
