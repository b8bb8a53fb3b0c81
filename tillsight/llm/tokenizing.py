"""Tokenization with a ``tokenizers`` vocabulary file, encoding each distinct pre-token once per worker.

Word-level and byte-level BPE tokens never span a word and the whitespace or punctuation that follows it.
Texts can therefore be split at those boundaries into segments that are encoded independently and cached.
"""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillsight.llm import ragged
from tillsight.llm.words import Words, as_bytes, split_at

TOKEN_ID = np.dtype("<u4")
# Caps the segment cache at about 100 MB.
MAX_REMEMBERED_SEGMENTS = 650_000
_SEGMENTS_PER_CALL = 4096
_PROBE_TEXT = "It's 12.5%,  isn't it?\n\n Déjà, vu!! a\u00a0 b\t(c).\r\nEnd "


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_SPACE = _byte_mask(b" \t\n\r")
_PUNCTUATION = _byte_mask(b"!#$%&*,.:;?")
_LETTER = _byte_mask(bytes(byte for byte in range(128) if chr(byte).isalpha()))


def split_segments(texts: pa.Array) -> Words:
    """Split texts at guaranteed pre-token boundaries, detected from the adjacent characters only."""
    data, text_offsets = ragged.from_binary(texts, np.uint8)
    indices = np.flatnonzero(data <= ord("?"))
    prev1, prev2, prev3 = (data.take(indices - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
    may_follow_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    # C3 is the lead byte of accented Latin letters, but also of the multiplication (97) and division (B7) signs.
    follows_letter = _LETTER.take(prev1) | (
        (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    )
    split_mask = np.zeros(len(data), np.bool_)
    split_mask[indices] = (_SPACE.take(data[indices]) & ~may_follow_space) | (
        _PUNCTUATION.take(data[indices]) & follows_letter
    )
    return split_at(data, text_offsets, split_mask)


class SegmentEncoder:
    """Caching encoder that produces the same ids as tokenizing the full text without special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    def agrees_on(self, text: str) -> bool:
        expected_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return self.encode(pa.array([text]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        segments = split_segments(texts)
        ids, offsets = ragged.from_binary(
            self._ids_of(segments.distinct).take(segments.codes), TOKEN_ID
        )
        return ids, offsets[segments.bounds]

    def count(self, segments: Words) -> np.ndarray:
        """Return the number of tokens in each segment."""
        return np.diff(
            ragged.from_binary(self._ids_of(segments.distinct), TOKEN_ID)[1]
        )[segments.codes]

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        segments = as_bytes(distinct)
        encoded = list(map(self._known.get, segments))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _SEGMENTS_PER_CALL):
            indices = cache_misses[start : start + _SEGMENTS_PER_CALL]
            for i, ids in zip(
                indices, self._encode_new([segments[i] for i in indices])
            ):
                encoded[i] = self._known[segments[i]] = ids
        if len(self._known) > MAX_REMEMBERED_SEGMENTS:
            # Frequent segments tend to be cached early, so evict the newest entries first.
            for _ in range(len(self._known) - MAX_REMEMBERED_SEGMENTS * 3 // 4):
                self._known.popitem()
        return pa.array(encoded, pa.large_binary())

    def _encode_new(self, segments: list[bytes]) -> list[bytes]:
        texts = [segment.decode(errors="replace") for segment in segments]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(segments) + 1))
        return as_bytes(ragged.to_binary(np.array(encoding.ids, TOKEN_ID), offsets))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> SegmentEncoder:
    """Return the per-process encoder, whose segment cache is reused across tasks."""
    return SegmentEncoder(definition)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file. Raises ``ValueError`` if its tokens can span segment boundaries."""
    definition = Path(path).read_text(encoding="utf-8")
    if not SegmentEncoder(definition).agrees_on(_PROBE_TEXT):
        raise ValueError(
            f"the tokenizer in {path} does not end its pre-tokens where words end"
        )
    return spark.sparkContext.broadcast(definition)
