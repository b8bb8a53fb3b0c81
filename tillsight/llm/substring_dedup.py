"""Substring deduplication: remove passages that occur more than once in a corpus.

Most word windows are unique, and a count-min sketch filters those out at a cost of four bytes each. Each block
of documents sketches its own windows, and the sketches are merged per shard, so the merged sketch scales with
the corpus and stays distributed. It can only overestimate, so there are no false negatives. A second pass
groups only the candidate duplicates by their 128-bit fingerprints.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillsight.llm import ragged
from tillsight.llm.blocks import (
    MESSAGE_SCHEMA,
    DocumentBlocks,
    process_shard_messages,
    build_messages,
    build_replies,
    get_shard_ranges,
)
from tillsight.llm.corpus import pack_other_columns
from tillsight.llm.tasks import BATCH_BYTES
from tillsight.llm.words import Words, combine_hashes, hash_windows, split_words

_ADDED_COLUMNS = ("n_words", "n_removed", "removed_spans")
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<first_word: long, words: long>>"
_FINGERPRINT_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8")])


@dataclass(frozen=True)
class CountMinConfig:
    """Dimensions of one count-min sketch shard. The defaults overestimate about 1 in 500 unique windows."""

    depth: int = 3
    width: int = 2**22

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Increment one counter per row for each key and return each key's minimum counter."""
        estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
        for row in range(self.depth):
            buckets = (combine_hashes(keys, row) % np.uint64(self.width)).astype(
                np.int64
            )
            counters = np.zeros(self.width, np.uint32)
            np.add.at(counters, buckets, np.uint32(1))
            np.minimum(estimates, counters[buckets], out=estimates)
        return estimates


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    sketch: CountMinConfig = CountMinConfig(),
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that occurs more than once in the corpus.

    Duplicates are detected on the input, and all occurrences are removed, including those within one document.
    Each word is removed with its trailing whitespace; the rest of the text is unchanged. Adds ``n_words``,
    ``n_removed`` and ``removed_spans``, replacing any columns with those names; other columns pass through.

    Every row is returned. Null, empty and short texts are unchanged. IDs do not affect the result and may be null
    or duplicated; a duplicate row counts as repeated text. Each text is processed in one task, however long it is.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    input_df = documents.select(
        "doc_id",
        "text",
        pack_other_columns(documents, "text", *_ADDED_COLUMNS).alias("rest"),
    )
    blocks = DocumentBlocks(input_df, block_bytes)
    search = _RepeatedPassageSearch(window, blocks.count, sketch)

    estimates_df = process_shard_messages(
        blocks.ask(search.sketch_block), search.merge_sketches
    )
    exact_df = process_shard_messages(
        blocks.receive(estimates_df, search.send_suspects, MESSAGE_SCHEMA),
        _find_exact_repeats,
    )
    replies_df = estimates_df.withColumn("exact", lit(False)).union(
        exact_df.withColumn("exact", lit(True))
    )
    deduplicated_df = blocks.receive(
        replies_df,
        search.cut_block,
        f"{input_df.select('rest').schema.toNullable().toDDL()}, {_RESULT_SCHEMA}",
    )
    unpacked_df = deduplicated_df.select("rest.*", "text", *_ADDED_COLUMNS)
    return unpacked_df.select(
        pack_other_columns(documents, *_ADDED_COLUMNS).alias("row"), *_ADDED_COLUMNS
    ).select("row.*", *_ADDED_COLUMNS)


class _BlockKeys:
    """A block's keys in ascending order, capped at two copies each, which is enough to detect duplicates."""

    def __init__(self, *key_parts: np.ndarray):
        self._order = (
            np.lexsort(key_parts[::-1])
            if len(key_parts) > 1
            else np.argsort(key_parts[0])
        )
        self._is_sent = np.arange(len(self._order)) < 2
        for part in key_parts:
            sorted_part = part[self._order]
            self._is_sent[2:] |= sorted_part[2:] != sorted_part[:-2]
        self.sent = self._order[self._is_sent]

    def repeated(self, replies: pa.Table) -> np.ndarray:
        """Return the indices of all keys that the shard replies flag as duplicates."""
        is_duplicate, _ = ragged.from_binary(replies["body"], np.bool_)
        return self._order[is_duplicate[np.cumsum(self._is_sent) - 1]]


class _BlockWindows:
    """A block's word windows, each with a start index and the high and low halves of its fingerprint."""

    def __init__(self, block: pa.Table, width: int):
        self.words = split_words(block["text"])
        self.firsts = ragged.ranges(
            self.words.bounds[:-1], np.maximum(self.words.sizes - width + 1, 0)
        )
        self._word_hashes = self.words.fingerprints()
        self._width = width
        self.high = hash_windows(self._word_hashes[:, 0], width)[self.firsts]

    def suspects(self, estimates: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and fingerprints of windows that the sketch flags as candidate duplicates."""
        candidates = _BlockKeys(self.high).repeated(estimates)
        low = hash_windows(self._word_hashes[:, 1], self._width)[
            self.firsts[candidates]
        ]
        return (
            self.firsts[candidates],
            np.column_stack((self.high[candidates], low))
            .view(_FINGERPRINT_DTYPE)
            .ravel(),
        )


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    """The executor-side steps of substring deduplication."""

    window: int
    shards: int
    sketch: CountMinConfig

    def sketch_block(self, block: pa.Table) -> pa.Table:
        """Return a block's sketch in sparse form: the 32-bit keys that determine which counters to increment."""
        hashes = _BlockWindows(block, self.window).high
        sent_hashes = hashes[_BlockKeys(hashes).sent]
        shards, offsets = get_shard_ranges(sent_hashes, self.shards)
        return build_messages(
            block, shards, ragged.to_binary(sent_hashes.astype("<u4"), offsets)
        )

    def merge_sketches(self, received: pa.Table) -> pa.Table:
        keys, offsets = ragged.from_binary(received["body"], "<u4")
        return build_replies(
            received, ragged.to_binary(self.sketch.estimate(keys) > 1, offsets)
        )

    def send_suspects(self, block: pa.Table, estimates: pa.Table) -> pa.Table:
        _, fingerprints = _BlockWindows(block, self.window).suspects(estimates)
        sent_fingerprints = fingerprints[
            _BlockKeys(fingerprints["high"], fingerprints["low"]).sent
        ]
        shards, offsets = get_shard_ranges(sent_fingerprints["high"], self.shards)
        return build_messages(
            block, shards, ragged.to_binary(sent_fingerprints, offsets)
        )

    def cut_block(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        windows = _BlockWindows(block, self.window)
        starts, fingerprints = windows.suspects(
            replies.filter(pc.invert(replies["exact"]))
        )
        duplicate_starts = starts[
            _BlockKeys(fingerprints["high"], fingerprints["low"]).repeated(
                replies.filter(replies["exact"])
            )
        ]
        return _remove_spans(
            block, windows.words, np.sort(duplicate_starts), self.window
        )


def _find_exact_repeats(received: pa.Table) -> pa.Table:
    fingerprints, offsets = ragged.from_binary(received["body"], _FINGERPRINT_DTYPE)
    order = np.lexsort((fingerprints["low"], fingerprints["high"]))
    adjacent_matches = np.flatnonzero(
        fingerprints[order[1:]] == fingerprints[order[:-1]]
    )
    is_duplicate = np.zeros(len(fingerprints), np.bool_)
    is_duplicate[order[adjacent_matches]] = is_duplicate[
        order[adjacent_matches + 1]
    ] = True
    return build_replies(received, ragged.to_binary(is_duplicate, offsets))


def _remove_spans(
    block: pa.Table, words: Words, window_starts: np.ndarray, window: int
) -> pa.Table:
    """Merge windows into spans and remove them from the texts. ``window_starts`` must be sorted word indices."""
    rows = np.searchsorted(words.bounds, window_starts, "right") - 1
    is_new_span = (np.diff(window_starts, prepend=0) > window) | (
        np.diff(rows, prepend=-1) > 0
    )
    starts = window_starts[is_new_span]
    ends = window_starts[np.roll(is_new_span, -1)] + window
    rows = rows[is_new_span]
    span_offsets = np.searchsorted(rows, np.arange(len(block) + 1))

    data, text_offsets = ragged.from_binary(block["text"], np.uint8)
    byte_starts = words.starts[starts]
    byte_sizes = (
        np.minimum(np.append(words.starts, len(data))[ends], text_offsets[rows + 1])
        - byte_starts
    )
    remaining = np.delete(data, ragged.ranges(byte_starts, byte_sizes))
    texts = ragged.to_binary(
        remaining, text_offsets - ragged.sizes_to_offsets(byte_sizes)[span_offsets]
    ).view(pa.string())
    removed_spans = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], ends - starts], ["first_word", "words"]
    )
    return pa.table(
        {
            "rest": block["rest"],
            "text": texts.take(
                pa.array(np.arange(len(block)), mask=block["text"].is_null().to_numpy())
            ),
            "n_words": words.sizes,
            "n_removed": ragged.segment_sums(ends - starts, span_offsets),
            "removed_spans": ragged.to_lists(removed_spans, span_offsets),
        }
    )
