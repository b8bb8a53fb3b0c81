"""Token counts that update incrementally after edits, without re-encoding the full text.

Each document has a segment tree of counts over chunks of its pre-tokens, held in two array columns that can be
persisted with it. An edit re-encodes only the affected leaves and updates their ancestors' sums.
"""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillsight.llm import ragged
from tillsight.llm.corpus import empty_if_null, pack_other_columns
from tillsight.llm.count_tree import CountTree, Leaves
from tillsight.llm.tasks import map_batches
from tillsight.llm.tokenizing import (
    SegmentEncoder,
    broadcast_tokenizer,
    split_segments,
    worker_encoder,
)

LEAF_BYTES = 256
_COUNTED_COLUMN_TYPES = {
    "text": "string",
    "n_tokens": "long",
    "char_sums": "array<long>",
    "token_sums": "array<long>",
}
_EDITED_COLUMN_TYPES = _COUNTED_COLUMN_TYPES | {"reencoded_chars": "long"}
_EDITS_SCHEMA = "array<struct<start: long, deleted: long, inserted: string>>"


def count_tokens(
    documents: DataFrame, tokenizer_path: str, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Add the token count of ``text`` as ``n_tokens``, and its segment tree as ``char_sums`` and ``token_sums``.

    Null text becomes an empty string with no tokens. Rows are counted independently, regardless of ID. The added
    columns replace any with the same names; other columns pass through.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def build_trees(batch: pa.RecordBatch) -> dict:
        leaves = _build_leaves(
            batch["text"], worker_encoder(tokenizer_broadcast.value), leaf_bytes
        )
        return {"rest": batch["rest"], "text": batch["text"]} | _columns(
            list(map(CountTree.over, leaves))
        )

    input_df = documents.select(
        pack_other_columns(documents, *_COUNTED_COLUMN_TYPES).alias("rest"),
        empty_if_null("text").alias("text"),
    )
    return map_batches(
        input_df, build_trees, _output_schema(input_df, _COUNTED_COLUMN_TYPES)
    ).select("rest.*", *_COUNTED_COLUMN_TYPES)


def apply_edits(
    counts_df: DataFrame,
    edits: Column,
    tokenizer_path: str,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Apply text edits to the output of ``count_tokens``, update the trees and add ``reencoded_chars``.

    ``edits`` is an array of structs (start, deleted, inserted), applied in order. Each replaces ``deleted``
    characters at ``start``, a zero-based offset into the text after earlier edits. Ranges are clamped to the text.
    Null numbers are treated as 0, null insertions as empty strings, and a null edit or array is a no-op.
    """
    tokenizer_broadcast = broadcast_tokenizer(counts_df.sparkSession, tokenizer_path)

    def update_batch(batch: pa.RecordBatch) -> dict:
        return _apply_edits_to_batch(
            batch, worker_encoder(tokenizer_broadcast.value), leaf_bytes
        )

    input_df = counts_df.select(
        pack_other_columns(counts_df, *_EDITED_COLUMN_TYPES).alias("rest"),
        *_COUNTED_COLUMN_TYPES,
        edits.cast(_EDITS_SCHEMA).alias("edits")
    )
    return map_batches(
        input_df, update_batch, _output_schema(input_df, _EDITED_COLUMN_TYPES)
    ).select("rest.*", *_EDITED_COLUMN_TYPES)


def _output_schema(df: DataFrame, column_types: dict[str, str]) -> str:
    return ", ".join(
        [
            df.select("rest").schema.toNullable().toDDL(),
            *map(" ".join, column_types.items()),
        ]
    )


def _columns(trees: list[CountTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "char_sums": pa.array([tree.chars for tree in trees], pa.list_(pa.int64())),
        "token_sums": pa.array([tree.tokens for tree in trees], pa.list_(pa.int64())),
    }


def _build_leaves(
    texts: pa.Array, encoder: SegmentEncoder, leaf_bytes: int
) -> list[Leaves]:
    """Split each text into leaves of about ``leaf_bytes``, aligned to pre-token boundaries."""
    segments = split_segments(texts)
    rows = ragged.parent_indices(segments.bounds)
    leaf_ids = (segments.starts - segments.starts[segments.bounds[rows]]) // leaf_bytes
    leaf_starts = np.flatnonzero(
        (np.diff(rows, prepend=-1) != 0) | (np.diff(leaf_ids, prepend=-1) != 0)
    )
    leaf_offsets = np.append(leaf_starts, len(rows))
    char_counts = ragged.segment_sums(
        pc.utf8_length(segments.distinct).to_numpy()[segments.codes], leaf_offsets
    ).tolist()
    token_counts = ragged.segment_sums(encoder.count(segments), leaf_offsets).tolist()
    text_offsets = np.searchsorted(leaf_starts, segments.bounds).tolist()
    return [
        Leaves(char_counts[start:end], token_counts[start:end])
        for start, end in pairwise(text_offsets)
    ]


def _apply_edits_to_batch(
    batch: pa.RecordBatch, encoder: SegmentEncoder, leaf_bytes: int
) -> dict:
    """Apply edits in rounds of one per document, re-encoding each round's affected regions as a batch."""
    texts = batch["text"].to_pylist()
    reencoded_chars = np.zeros(len(batch), np.int64)
    trees = list(
        map(CountTree, batch["char_sums"].to_pylist(), batch["token_sums"].to_pylist())
    )
    edits = [
        list(filter(None, row_edits or [])) for row_edits in batch["edits"].to_pylist()
    ]
    rows = range(len(batch))
    for edit_index in count():
        rows = [row for row in rows if edit_index < len(edits[row])]
        if not rows:
            break
        regions, region_texts = [], []
        for row in rows:
            text, edit = texts[row], edits[row][edit_index]
            start = min(max(edit["start"] or 0, 0), len(text))
            end = min(start + max(edit["deleted"] or 0, 0), len(text))
            inserted = edit["inserted"] or ""
            regions.append(trees[row].around(start, end))
            region_texts.append(
                text[regions[-1].start : start] + inserted + text[end : regions[-1].end]
            )
            texts[row] = text[:start] + inserted + text[end:]
        # Let a leaf double in size before splitting so that small insertions do not restructure the tree.
        for row, region, leaves in zip(
            rows,
            regions,
            _build_leaves(pa.array(region_texts), encoder, 2 * leaf_bytes),
        ):
            trees[row] = trees[row].replaced(region, leaves)
            reencoded_chars[row] += sum(leaves.chars)
    columns = {"rest": batch["rest"], "text": pa.array(texts, pa.string())}
    return columns | _columns(trees) | {"reencoded_chars": reencoded_chars}
