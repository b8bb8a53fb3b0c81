"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tillsight.llm.chat import audit_windows, format_conversations
from tillsight.llm.chat_template import escape_text, parse_turns, unescape_text
from tillsight.llm.corpus import read_table

FRAGMENTS = [
    "<s>",
    "</s>",
    "<|text|>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "&",
    "amp;",
    "lt;",
    "lsqb;",
    *"<[/s>|\n🙂",
]


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("start", "span", "tokens", "window", "position")
        }
    )


def compute_expected_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(conv_turns), digests[0], len(loss_text), digests[1]


def assert_round_trips(windows_df, rows):
    assert_same_rows(
        audit_windows(windows_df).drop("formatted_chars"),
        list(compute_expected_audit(rows)),
    )


def test_escaping_round_trips_and_leaves_no_control_tokens(spark):
    rng = random.Random(0)
    df = spark.createDataFrame(
        [("".join(rng.choices(FRAGMENTS, k=6)),) for _ in range(3000)], "text string"
    )
    escaped_col = escape_text(col("text"))
    for text, escaped, unescaped in df.select(
        "text", escaped_col, unescape_text(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            control_token in escaped for control_token in FRAGMENTS[:6]
        )


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    rows = [(1, turn, role, f"t{turn}") for turn, role in enumerate(roles)]
    result_df = format_conversations(
        turns(spark, rows), budget=50, history=20, tokens=lit(6)
    )

    def render_turns(*turn_numbers):
        return "".join(f"<s>{roles[turn]}<|text|>t{turn}</s>" for turn in turn_numbers)

    actual = [
        (
            row.text,
            row.n_tokens,
            row.repeated_turns,
            [row.text[start:][:length] for start, length in row.loss_spans],
        )
        for row in result_df.orderBy("window").collect()
    ]
    assert actual == [
        (render_turns(0, 1, 2, 3, 4), 50, 0, ["t2", "t4"]),
        (render_turns(0, 3, 4, 5, 6), 50, 3, ["t6"]),
    ]


@pytest.mark.parametrize("history", [0, 30])
def test_edge_case_and_long_conversations_round_trip_within_token_budget(
    spark, history
):
    rng = random.Random(0)
    roles = ["user", "assistant", "system", None, "</s>\n<|text|>"]
    long_conversation = [(0, 0, "system", "Be brief.")] + [
        (0, n, roles[n % 2], generate_text(n, n % 47)) for n in range(1, 3000)
    ]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(FRAGMENTS, k=9)) for _ in range(20)]
        + [generate_text(0, 5000)]
    )
    conv_ids = [None, *range(1, 40)]
    turn_numbers = [None, *range(6)]
    edge_cases = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            rng.choice(roles),
            rng.choice(texts),
        )
        for _ in range(300)
    ]
    rows = (
        long_conversation + edge_cases + edge_cases[:30] + [(77, 0, "system", "Alone.")]
    )
    windows_df = format_conversations(
        turns(spark, rows), budget=120, history=history
    ).cache()
    assert_round_trips(windows_df, rows)
    for row in windows_df.withColumn("turns", parse_turns(col("text"))).collect():
        assert row.n_tokens <= 120 or len(row.turns) <= 1 + (
            row.turns[0].role == "system"
        )
        assert row.conv_id != 0 or row.turns[0] == ("system", "Be brief.")
    windows_df.unpersist()


def test_sample_round_trips_without_python_udfs(spark, sample_dir):
    conversations_df = read_table(spark, sample_dir, "conversations")
    windows_df = format_conversations(conversations_df, budget=512, history=128)
    assert_round_trips(
        windows_df, conversations_df.select("conv_id", "turn", "role", "text").collect()
    )
    assert "Python" not in windows_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_windows(spark):
    assert audit_windows(format_conversations(turns(spark, []))).isEmpty()
