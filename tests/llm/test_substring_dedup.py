import random
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    words,
)
from tillsight.llm.substring_dedup import CountMinConfig, remove_repeated_passages


def compute_expected_removals(rows, window_size):
    def extract_ngrams(text):
        doc_words = words(text)
        return [
            tuple(doc_words[start : start + window_size])
            for start in range(len(doc_words) - window_size + 1)
        ]

    ngram_counts = Counter(ngram for _, text in rows for ngram in extract_ngrams(text))
    for doc_id, text in rows:
        repeat_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            pos for start in repeat_starts for pos in range(start, start + window_size)
        }
        remaining_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        yield doc_id, len(words(text)), len(removed_positions), sorted(
            removed_positions
        ), remaining_words


def found(result_df):
    for row in result_df.collect():
        removed_positions = [
            pos
            for start, length in row.removed_spans
            for pos in range(start, start + length)
        ]
        yield row.doc_id, row.n_words, row.n_removed, removed_positions, words(row.text)


@pytest.mark.parametrize(
    "sketch",
    [CountMinConfig(), CountMinConfig(depth=2, width=16)],
    ids=["roomy", "saturated"],
)
def test_removals_are_exact_regardless_of_sketch_size(spark, sketch):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abcD", k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window=7, sketch=sketch, block_bytes=1000
    )
    assert_same_rows(list(found(result_df)), list(compute_expected_removals(rows, 7)))


def test_handles_edge_case_rows_and_high_frequency_passage(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    shared_passage_rows = [
        (
            100 + n,
            f"{generate_text(n, n % 5)} {generate_text(-1, 35 - n % 2)}\n{generate_text(900 + n, 8)}",
        )
        for n in range(10, 200)
    ]
    rows = make_edge_case_rows() + shared_passage_rows
    docs_df = create_documents_df(spark, rows, (*CONFLICTING_COLUMNS, "n_removed"))
    result_df = remove_repeated_passages(docs_df)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert_same_rows(list(found(result_df)), list(compute_expected_removals(rows, 35)))


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [(1, " Head\n\na b\tc  tail\n"), (2, "x a b c"), (3, None), (4, "A b c\r\n")]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window=3
    ).select("doc_id", "text", "block")
    expected = [(1, " Head\n\ntail\n"), (2, "x "), (3, None), (4, "A b c\r\n")]
    assert_same_rows(result_df, [(*row, "block") for row in expected])


def test_sketch_never_underestimates_and_rarely_overestimates():
    unique_hashes = (
        np.random.default_rng(0).choice(2**32, 500_000, replace=False).astype(np.uint32)
    )
    estimates = CountMinConfig().estimate(
        np.concatenate((unique_hashes, unique_hashes[:1000]))
    )
    assert (estimates[:1000] >= 2).all() and (estimates[1000:-1000] > 1).mean() < 0.005


def test_all_passes_share_one_file_scan(spark, sample_dir):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).select("n_removed")
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()
