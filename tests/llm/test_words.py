import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, words
from tillsight.llm import tokenizing
from tillsight.llm.corpus import resolve_tokenizer_path
from tillsight.llm.words import hash_windows, split_words

CHARACTERS = "ab Zé'st.,!\n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301×1日🙂<|>"
texts_strategy = st.lists(st.none() | st.text(CHARACTERS, max_size=30), max_size=6)


@given(texts_strategy)
@settings(deadline=None)
def test_split_words_matches_reference_regex(batch):
    result = split_words(pa.array(["skipped", *batch], pa.string())[1:])
    decoded_words = result.distinct.take(result.codes).to_pylist()
    assert [
        decoded_words[start:end] for start, end in zip(result.bounds, result.bounds[1:])
    ] == list(map(words, batch))


@pytest.mark.parametrize("width", [1, 2, 5, 11, 35])
def test_hashes_are_equal_iff_windows_are_equal(width):
    values = (np.random.default_rng(0).random(3000) < 0.1).astype(np.uint64)
    windows = [
        values[start : start + width].tobytes()
        for start in range(len(values) - width + 1)
    ]
    hashes = hash_windows(values, width).tolist()
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segment_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_SEGMENTS", 50)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = tokenizing.SegmentEncoder(tokenizer.to_str())

    @given(texts_strategy | st.just(EDGE_CASE_TEXTS))
    @settings(deadline=None, max_examples=300)
    def assert_token_ids_match(batch):
        token_ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_token_ids_match()


def test_rejects_tokenizer_incompatible_with_word_segmentation(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(str(tmp_path / "spaced.json"))
    with pytest.raises(ValueError, match="pre-tokens"):
        tokenizing.broadcast_tokenizer(spark, str(tmp_path / "spaced.json"))
