import random
from collections import Counter

import numpy as np

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    create_documents_df,
    words,
)
from tillsight.llm.corpus import read_table
from tillsight.llm.decision_list import Condition, Rule, learn_rules
from tillsight.llm.quality import evaluate_quality, learn_quality_rules
from tillsight.llm.queries import quality_verdicts

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id, text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 5]) for start in range(len(doc_words) - 4)
    ]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(doc_words) < 10 or 100 * len(repeated_positions) > 20 * len(
        doc_words
    )
    return (
        doc_id,
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", " \n", "#<b>\t"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n % 70))) for n in range(100, 300)
    ]
    result_df = evaluate_quality(
        create_documents_df(spark, rows, (*CONFLICTING_COLUMNS, "kept", "n_words")), []
    )
    expected = [compute_expected_metrics(*row) for row in rows]
    assert_same_rows(
        result_df.select(*BASE_COLUMNS, "kept", "row"),
        [(*row, not row[-1], "row") for row in expected],
    )


def test_sample_is_evaluated_without_shuffle_or_python_udf(
    spark, sample_dir, sample_texts
):
    result_df = quality_verdicts(spark, sample_dir)
    assert_same_rows(
        result_df.select(*BASE_COLUMNS),
        [compute_expected_metrics(*row) for row in sample_texts.items()],
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_learned_rules_generalize_to_held_out_documents(
    spark, sample_dir, sample_labels
):
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 3 != 0"))
    result_df = evaluate_quality(docs_df.filter("doc_id % 3 = 0"), rules)
    held_out_rows = [row for row in result_df.collect() if row.doc_id in sample_labels]
    assert (
        np.mean(
            [
                (row.failed_rule is None) == sample_labels[row.doc_id]["quality"]
                for row in held_out_rows
            ]
        )
        > 0.97
    )


def test_sequential_covering_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    statistics = dict(zip("xyz", rng.random((3, 6000))))
    true_labels = ((statistics["x"] > 0.6) & (statistics["y"] <= 0.5)) | (
        statistics["z"] > 0.9
    )
    rules = learn_rules(statistics, true_labels ^ (rng.random(6000) < 0.02))
    assert (
        np.mean(
            np.any([rule.holds(statistics) for rule in rules], axis=0) == true_labels
        )
        > 0.99
    )
    assert len(rules) <= 4 and {"x", "y"} in [
        {condition.statistic for condition in rule.conditions} for rule in rules
    ]


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("n_words", True, 11), Condition("capital_share", True, 0.5)))
    ]
    rules.append(Rule((Condition("n_words", True, 10),)))
    rows = enumerate(map(" ".join, ["abcdefghij", "ABCDEFGHIJK", "ABCDEFGHIJKL"]))
    expected = [
        (0, None, True),
        (1, "n_words > 10", False),
        (2, "n_words > 11 AND capital_share > 0.5", False),
    ]
    assert_same_rows(
        evaluate_quality(create_documents_df(spark, rows), rules).select(
            "doc_id", "failed_rule", "kept"
        ),
        expected,
    )


def test_learns_no_rules_without_both_classes(spark):
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 1), (2, None), (None, 0), (99, 0)], "doc_id long, quality int"
    )
    assert (
        learn_quality_rules(
            create_documents_df(spark, make_edge_case_rows(10)), labels_df
        )
        == []
    )
    assert learn_quality_rules(create_documents_df(spark, []), labels_df) == []
    assert evaluate_quality(create_documents_df(spark, []), []).isEmpty()
