import random

import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    create_documents_df,
    generate_text,
)
from tillsight.llm.corpus import resolve_tokenizer_path
from tillsight.llm.token_counts import apply_edits, count_tokens

EDITS_SCHEMA = "array<struct<start: long, deleted: long, inserted: string>>"


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def make_token_counter(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def apply_reference_edits(text, edits):
    for start, deleted, inserted in edits:
        text = text[:start] + inserted + text[start + deleted :]
    return text


def test_token_counts_match_reference_for_edge_case_rows(spark, path):
    rows = make_edge_case_rows()
    token_counter = make_token_counter(path)
    result_df = count_tokens(
        create_documents_df(spark, rows, (*CONFLICTING_COLUMNS, "n_tokens")), path
    )
    expected = [
        (doc_id, token_counter(text), len(text or ""), "rest") for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_tokens", col("char_sums")[1], "rest"), expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_persisted_trees_keep_token_counts_correct_after_random_edits(
    spark, name, tmp_path
):
    rng = random.Random(0)
    tokenizer_path = resolve_tokenizer_path(name)
    insertions = [
        "",
        " ",
        "  ",
        "\n",
        "'",
        "s",
        ".",
        "\u00a0",
        "\u0301",
        "7",
        "🙂",
        generate_text(0, 40),
    ]
    texts = EDGE_CASE_TEXTS[1:-1] * 20 + [generate_text(n, n) for n in range(60)]

    def generate_edits(text):
        delete_lengths = rng.choices([0, 1, 1, 2, 9, 100], k=rng.randrange(8))
        return [
            (rng.randrange(len(text) + 3), length, rng.choice(insertions))
            for length in delete_lengths
        ]

    rows = [
        (doc_id, text, generate_edits(text), generate_edits(text))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(
        rows, f"doc_id long, text string, early {EDITS_SCHEMA}, late {EDITS_SCHEMA}"
    ).coalesce(2)
    apply_edits(
        count_tokens(docs_df, tokenizer_path, 8), col("early"), tokenizer_path, 8
    ).write.parquet(str(tmp_path / "trees"))
    result_df = apply_edits(
        spark.read.parquet(str(tmp_path / "trees")), col("late"), tokenizer_path, 8
    )
    token_counter = make_token_counter(tokenizer_path)
    edited_rows = [
        (doc_id, apply_reference_edits(text, early + late))
        for doc_id, text, early, late in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_tokens"),
        [(*row, token_counter(row[1])) for row in edited_rows],
    )


def test_editing_long_text_reencodes_few_characters(spark, path):
    text = generate_text(0, 50_000)
    edits = [(100_000, 5, "new words"), (0, 0, "Title\n")]
    docs_df = spark.createDataFrame(
        [(1, text, edits)], f"doc_id long, text string, edits {EDITS_SCHEMA}"
    ).coalesce(1)
    row = apply_edits(count_tokens(docs_df, path), col("edits"), path).first()
    assert (
        row.n_tokens == make_token_counter(path)(apply_reference_edits(text, edits))
        and row.reencoded_chars < 1000
    )


def test_null_and_out_of_range_edits(spark, path):
    cases = [
        (None, "a b"),
        ([None], "a b"),
        ([(None, None, "x")], "xa b"),
        ([(-5, 1, None), (9, -1, "!")], " b!"),
    ]
    schema = f"doc_id int, text string, edits {EDITS_SCHEMA}, want string"
    docs_df = spark.createDataFrame([(1, "a b", *case) for case in cases], schema)
    rows = apply_edits(
        count_tokens(docs_df.coalesce(1), path), col("edits"), path
    ).collect()
    token_counter = make_token_counter(path)
    assert [(row.text, row.n_tokens) for row in rows] == [
        (row.want, token_counter(row.want)) for row in rows
    ]


def test_empty_input_returns_no_rows(spark, path):
    assert apply_edits(
        count_tokens(create_documents_df(spark, []), path), lit(None), path
    ).isEmpty()
