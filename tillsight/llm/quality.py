"""Text quality filtering using a few statistics and interpretable rules learned from labels.

The statistics and rules are built-in Spark expressions, so evaluation takes a single pass with no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillsight.llm.corpus import (
    WORD_PATTERN,
    sample_labelled_documents,
    bind_once,
    empty_if_null,
    pack_other_columns,
    extract_words,
)
from tillsight.llm.decision_list import Rule, first_match, learn_rules

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
)
MAX_TRAINING_ROWS = 20_000
_VERDICT_COLUMNS = ("base_failed", "failed_rule", "kept")
_WINDOW_WORDS = 5
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by any window that occurs at least twice. Sorting makes duplicate windows adjacent."""

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_window = get(sorted_windows, i - 1)["window"]
            next_window = get(sorted_windows, i + 1)["window"]
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return sort_array(F.filter(sorted_windows, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda pos, i: least(pos - get(positions, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows, lambda window, pos: struct(window.alias("window"), pos.alias("place"))
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats,
        bind_once(
            bind_once(sort_array(indexed_windows), find_duplicate_positions),
            count_covered_words,
        ),
    ).otherwise(0)


def _compute_text_counts(text: Column) -> Column:
    """Return a struct containing the ``COUNT_COLUMNS`` values for a text."""

    def build_counts_struct(words: Column, lines: Column) -> Column:
        start_positions = sequence(lit(1), size(words) - _WINDOW_WORDS + 1)
        windows = transform(
            start_positions,
            lambda start: array_join(F.slice(words, start, _WINDOW_WORDS), " "),
        )
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > _WINDOW_WORDS, bind_once(windows, _count_words_in_repeats)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count_exprs[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        extract_words(text),
        lambda words: bind_once(
            lines_with_words, lambda lines: build_counts_struct(words, lines)
        ),
    )


def _with_counts(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    # Use a generator expression (inline) so Spark does not recompute the counts for each reference.
    return df.select(
        *passthrough_cols, inline(array(_compute_text_counts(empty_if_null("text"))))
    )


def _build_rule_statistics() -> dict[str, Column]:
    """Build the statistics that rules can test. Ratios with a zero denominator divide by 1 instead."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbols_per_word": safe_ratio("n_symbols", "n_words"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "repeat_word_share": safe_ratio("n_repeat_words", "n_words"),
        # Unlike the distinct-word ratio, this barely decreases with length for high-quality text.
        "vocabulary_growth": log1p("n_distinct_words")
        / log1p(greatest("n_words", lit(1))),
        "duplicate_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "mean_word_length": safe_ratio("word_chars", "n_words"),
        "words_per_line": safe_ratio("n_words", "n_lines"),
        "n_words": col("n_words"),
    }


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rules that reject documents with a ``quality`` label of 0, using at most ``max_rows`` labelled documents.

    Null labels are ignored. Returns no rules unless both classes are present.
    """
    statistics = _build_rule_statistics()
    counts_df = _with_counts(
        sample_labelled_documents(documents, labels, "quality", max_rows),
        "doc_id",
        "label",
    )
    rows = sorted(
        counts_df.select(xxhash64("doc_id"), "label", *statistics.values()).collect()
    )
    _, label, *values = np.array(rows, np.float64).reshape(-1, 2 + len(statistics)).T
    return learn_rules(dict(zip(statistics, values)), label == 0)


def evaluate_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``COUNT_COLUMNS`` for the full text, ``base_failed``, the first ``failed_rule`` (if any), and ``kept``.

    A text fails the base check if it has fewer than ten words, or if more than 20% of its words are in repeated
    five-word windows. Null text is treated as empty and therefore fails. Rows are evaluated independently,
    regardless of id. The added columns overwrite existing columns of the same name; all others pass through.
    """
    n_words = col("n_words")
    base_failed = (n_words < _MIN_WORDS) | (
        100 * col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words
    )
    return (
        _with_counts(
            documents,
            pack_other_columns(documents, *COUNT_COLUMNS, *_VERDICT_COLUMNS).alias(
                "row"
            ),
        )
        .withColumns(
            {
                "base_failed": base_failed,
                "failed_rule": first_match(rules, _build_rule_statistics()),
            }
        )
        .withColumn("kept", ~col("base_failed") & col("failed_rule").isNull())
        .select("row.*", *COUNT_COLUMNS, *_VERDICT_COLUMNS)
    )
