"""Vectorized word splitting and n-gram hashing for batches of texts, avoiding a per-word Python loop."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tillsight.llm import ragged

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Small enough for a batch of hashes to stay in the CPU cache during mixing.
_MIX_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed only once.

    Text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``. ``starts`` holds each word's byte
    offset in the concatenated texts.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return each word's 128-bit hash as a row of two uint64 values."""
        return hash_strings(self.distinct).take(self.codes, axis=0)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace. Null texts yield no words."""
    data, text_offsets = ragged.from_binary(texts, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    can_start = np.concatenate(([True], ~in_word))
    can_end = np.concatenate((~in_word, [True]))
    can_start[text_offsets] = can_end[text_offsets] = True
    starts = np.flatnonzero(in_word & can_start[:-1])
    ends = np.flatnonzero(in_word & can_end[1:]) + 1
    words_and_gaps = _to_string_array(
        data, np.append(np.column_stack((starts, ends)), len(data))
    )
    return _dictionary_encode(
        words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)), starts, text_offsets
    )


def split_at(
    data: np.ndarray, text_offsets: np.ndarray, split_mask: np.ndarray
) -> Words:
    """Split texts, given as bytes and offsets, before each byte flagged in ``split_mask``. All bytes are kept."""
    is_boundary = np.append(split_mask, True)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        _to_string_array(data, offsets), offsets[:-1], text_offsets
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _dictionary_encode(
    words: pa.Array, starts: np.ndarray, text_offsets: np.ndarray
) -> Words:
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
    )


def as_bytes(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return each string's 128-bit hash as a row of two uint64 values."""
    return np.frombuffer(
        b"".join(map(xxh3_128_digest, as_bytes(strings))), "<u8"
    ).reshape(-1, 2)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned integers."""
    mixed = left * _GOLDEN_GAMMA
    mixed += right
    for start in range(0, len(mixed), _MIX_BATCH_SIZE):
        batch = mixed[start : start + _MIX_BATCH_SIZE]
        for multiplier in _MIX_MULTIPLIERS:
            batch ^= batch >> 31
            batch *= multiplier
        batch ^= batch >> 31
    return mixed


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values by repeatedly doubling the hashed span."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span += step
    return hashes
