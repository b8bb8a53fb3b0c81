"""Word shingles, MinHash signatures and exact Jaccard similarity for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm import ragged
from tillsight.llm.words import combine_hashes, hash_windows, hash_strings, split_words

SIGNATURE_TOKENS = 256
TOKEN_DTYPE = np.dtype("<u2")
_MULTIPLIERS = combine_hashes(np.arange(SIGNATURE_TOKENS, dtype=np.uint64), 1).astype(
    np.uint32
) | np.uint32(1)
_SHINGLES_PER_PRODUCT = 2048


class ShingleSets:
    """The distinct ``width``-word shingles of each ASCII-lowercased text, stored as 64-bit hashes.

    A text shorter than ``width`` words has one shingle, and a text with no words has none.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, width: int):
        words = split_words(pc.ascii_lower(texts))
        self._word_hashes = words.fingerprints()
        self._word_bounds = words.bounds
        # Zero-pad each text so that short texts still produce a full-width shingle.
        padded = np.insert(
            self._word_hashes[:, 0], np.repeat(words.bounds[1:], width - 1), 0
        )
        counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
        hashes = hash_windows(padded, width)[
            ragged.ranges(ragged.sizes_to_offsets(words.sizes + width - 1)[:-1], counts)
        ]
        offsets = ragged.sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][counts > 0]] = True
        self.sizes = ragged.segment_sums(is_first, offsets)
        self._hashes, self._bounds = hashes[is_first], ragged.sizes_to_offsets(
            self.sizes
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit hash of each text's words. Texts with the same hash have equal shingle sets."""
        hashes = hash_strings(
            ragged.to_binary(self._word_hashes.ravel(), 2 * self._word_bounds)
        )
        return ragged.to_binary(hashes.ravel(), 2 * np.arange(len(hashes) + 1))

    def signatures(self) -> pa.Array:
        """Return MinHash signatures. Two sets match at each position with probability >= their Jaccard similarity."""
        nonempty_rows = np.flatnonzero(self.sizes)
        keys = self._hashes.astype(np.uint32)
        starts = self._bounds[nonempty_rows]
        minhashes = np.zeros((len(self.sizes), SIGNATURE_TOKENS), TOKEN_DTYPE)
        permuted = np.empty_like(keys)
        for i, multiplier in enumerate(_MULTIPLIERS):
            minhashes[nonempty_rows, i] = np.minimum.reduceat(
                np.multiply(keys, multiplier, out=permuted), starts
            )
        return ragged.to_binary(
            minhashes.ravel(), SIGNATURE_TOKENS * np.arange(len(minhashes) + 1)
        )

    def similar(self, min_percent: int) -> np.ndarray:
        """Return a boolean matrix whose off-diagonal entries flag a Jaccard similarity of at least ``min_percent``."""
        order = np.argsort(self._hashes)
        sorted_hashes = self._hashes[order]
        equals_previous = np.append(False, sorted_hashes[1:] == sorted_hashes[:-1])[
            : len(order)
        ]
        is_shared = equals_previous | np.roll(equals_previous, -1)
        rows = ragged.parent_indices(self._bounds)[order[is_shared]]
        cols = np.cumsum(~equals_previous[is_shared])
        overlaps = np.zeros((len(self.sizes),) * 2, np.int64)
        splits = np.flatnonzero(np.diff(cols // _SHINGLES_PER_PRODUCT)) + 1
        for chunk_rows, chunk_cols in zip(
            np.split(rows, splits), np.split(cols % _SHINGLES_PER_PRODUCT, splits)
        ):
            incidence = np.zeros(
                (len(self.sizes), chunk_cols.max(initial=0) + 1), np.float32
            )
            incidence[chunk_rows, chunk_cols] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return (overlaps > 0) & (
            100 * overlaps
            >= min_percent * (self.sizes[:, None] + self.sizes - overlaps)
        )
