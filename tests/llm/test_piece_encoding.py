import hashlib
import random
from dataclasses import replace
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.comparison import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, create_documents_df
from tillsight.llm.corpus import resolve_tokenizer_path
from tillsight.llm.lattice import segment_words
from tillsight.llm.piece_encoding import MAX_BROADCAST_BYTES, decode_ids, encode_texts
from tillsight.llm.piece_model import PieceModel
from tillsight.llm.queries import PIECE_MODEL, piece_encoded_documents


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def test_sample_encoding_matches_sentencepiece_and_round_trips(
    spark, sample_dir, sample_texts, library
):
    actual = {
        row.doc_id: (row.ids, row.decoded_sha256)
        for row in piece_encoded_documents(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: (library.encode(text), hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in sample_texts.items()
    }


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 3000, 0])
def test_edge_case_encoding_matches_sentencepiece_for_any_broadcast_limit(
    spark, model, library, broadcast_bytes
):
    rng = random.Random(0)
    pieces = model.pieces["piece"].to_pylist()
    concatenated_pieces = [
        "".join(rng.choices(pieces, k=12)).replace("▁", rng.choice(["", " "]))
        for _ in range(300)
    ]
    char_runs = [
        "".join(rng.choice(" -=a.0") * rng.randrange(40) for _ in range(4))
        for _ in range(100)
    ]
    rows = make_edge_case_rows(20_000) + list(
        enumerate(concatenated_pieces + char_runs, 100)
    )
    result_df = encode_texts(create_documents_df(spark, rows), model, broadcast_bytes)
    expected = [
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.withColumn("decoded", decode_ids(col("ids"), model)), expected
    )


def test_very_long_word_encoding_matches_sentencepiece(spark, model, library):
    rng = random.Random(0)
    random_words = [
        "".join(rng.choices("aenrst", k=length))
        for length in (1022, 1023, 1024, 2047, 100_000)
    ]
    rows = list(enumerate(["z" * 300_000, "=" * 5000, *random_words]))
    assert dict(encode_texts(create_documents_df(spark, rows), model).collect()) == {
        n: library.encode(text) for n, text in rows
    }


def test_unigram_model_selects_maximum_likelihood_segmentation(spark, model):
    rng = random.Random(0)
    pieces = ["a", "b", "ab", "ba", "aa", "bab", "abba"]
    scores = [rng.uniform(-6, -1) for _ in pieces]
    unigram_model = replace(
        model,
        pieces=pa.table({"piece": pieces, "id": range(len(pieces)), "score": scores}),
    )

    @cache
    def get_best_score(word):
        candidate_scores = (
            score + get_best_score(word[len(piece) :])
            for piece, score in zip(pieces, scores)
            if word.startswith(piece)
        )
        return max(candidate_scores, default=0)

    long_word = "".join(random.Random(1).choices("ab", k=3000))
    # Warm the cache with the shortest suffixes first to limit recursion depth.
    for start in reversed(range(len(long_word))):
        get_best_score(long_word[start:])
    word_counts = [
        (word, 1)
        for word in {
            "".join(rng.choices("ab", k=rng.randint(1, 11))) for _ in range(80)
        }
    ]
    word_counts.append((long_word, 1))
    for row in segment_words(
        spark.createDataFrame(word_counts, "word string, count long"), unigram_model
    ).collect():
        assert "".join(pieces[piece_id] for piece_id in row.ids) == row.word
        assert sum(scores[piece_id] for piece_id in row.ids) == pytest.approx(
            get_best_score(row.word)
        )


def test_decoding_handles_special_invalid_and_null_ids(spark, model, library):
    hello_ids = library.encode("hello")
    invalid_byte_id = model.byte_ids[0xFF]
    rows = [
        ([1, *hello_ids, 2], "hello"),
        ([None, -1, 10**6, 0], ""),
        ([invalid_byte_id], "\ufffd"),
        ([], ""),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "ids array<int>, text string")
    assert_same_rows(df.withColumn("text", decode_ids(col("ids"), model)), rows)


def test_empty_input_returns_no_rows(spark, model):
    assert encode_texts(create_documents_df(spark, []), model).isEmpty()
