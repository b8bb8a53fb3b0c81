"""SentencePiece encoding and decoding of whole texts.

Each distinct word in the corpus is segmented once using a relational lattice. Texts are then encoded by looking
up their words' token ids in the resulting lexicon.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    log2,
    make_valid_utf8,
    size,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillsight.llm import ragged
from tillsight.llm.corpus import constant_array, bind_once
from tillsight.llm.lattice import segment_words
from tillsight.llm.piece_model import PieceModel, PreTokenizer
from tillsight.llm.tasks import map_batches
from tillsight.llm.words import as_bytes
from tillsight.plans.joins import join_summary
from tillsight.plans.lineage import materialize_to_parquet

MAX_BROADCAST_BYTES = 128 * 2**20
_SPARK_HASH_SEED = 42


def encode_texts(
    documents: DataFrame,
    model: PieceModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, matching the SentencePiece library.

    The most frequent words, up to ``max_broadcast_bytes``, are broadcast for a map-side lookup. If the lexicon is
    larger, each text is first joined with its remaining words. A null or empty text has no token ids. Each input
    row produces one output row, even if its id is null or duplicated. Other columns are ignored.
    """
    pre_tokenizer = PreTokenizer(model)

    def count_words(batch: pa.RecordBatch) -> dict:
        words = pre_tokenizer.cut(batch["text"])
        return {
            "word": words.distinct.cast(pa.string()),
            "count": np.bincount(words.codes),
        }

    partial_counts = map_batches(
        documents.select("text"), count_words, "word string, count long"
    )
    lexicon = segment_words(
        materialize_to_parquet(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        ),
        model,
    )
    frequent_words, is_complete = _collect_frequent_words(lexicon, max_broadcast_bytes)
    words_broadcast = documents.sparkSession.sparkContext.broadcast(frequent_words)
    texts = documents.select(col("doc_id").cast("long"), "text")

    def extract_rare_words(batch: pa.RecordBatch) -> dict:
        words = pre_tokenizer.cut(batch["text"])
        rare_indices = np.flatnonzero(
            _find_word_indices(words_broadcast.value, words.distinct)[words.codes] < 0
        )
        row_indices = np.searchsorted(words.bounds, rare_indices, "right") - 1
        return {
            "digest": batch["digest"].take(row_indices),
            "word": words.distinct.take(words.codes[rare_indices]).cast(pa.string()),
        }

    if is_complete:
        texts = texts.withColumn(
            "rare", lit(None).cast("array<struct<word: string, ids: array<int>>>")
        )
    else:
        # Hash collisions are harmless: the affected texts just receive extra lexicon entries.
        texts = texts.withColumn("digest", xxhash64("text"))
        rare_entries = (
            map_batches(texts, extract_rare_words, "digest long, word string")
            .distinct()
            .join(lexicon, "word")
        )
        entries_by_digest = rare_entries.groupBy("digest").agg(
            collect_list(struct("word", "ids")).alias("rare")
        )
        texts = join_summary(texts, entries_by_digest, "digest", "left")
    return map_batches(
        texts,
        lambda batch: _encode_batch(batch, pre_tokenizer, words_broadcast.value),
        "doc_id long, ids array<int>",
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for null input.

    Control, unknown and null ids are skipped, and invalid UTF-8 bytes become the replacement character. An
    encode/decode round trip returns the normalised text, with the whitespace marker converted to a space.
    """
    surfaces = constant_array(map(bytes.hex, model.surfaces), "string")
    decoded = unhex(
        array_join(transform(ids, lambda token_id: get(surfaces, token_id)), "")
    ).cast("string")
    if model.adds_space:
        decoded = bind_once(
            decoded,
            lambda text: when(text.startswith(" "), substr(text, lit(2))).otherwise(
                text
            ),
        )
    return make_valid_utf8(decoded)


def _collect_frequent_words(
    lexicon: DataFrame, max_bytes: int
) -> tuple[pa.Table, bool]:
    """Collect the ``ids`` of the most frequent words that fit in ``max_bytes``, sorted by ascending hash.

    Also returns whether they cover the whole lexicon. Words with colliding hashes fall back to the join, so a
    lookup by hash is exact.
    """
    tier = floor(log2("count"))
    entry_bytes = 12 + 4 * size("ids")
    tier_bytes = dict(lexicon.groupBy(tier).agg(F.sum(entry_bytes)).collect())
    min_tier = next(
        cutoff
        for cutoff in range(65)
        if sum(tier_bytes.get(t, 0) for t in range(cutoff, 64)) <= max_bytes
    )
    frequent_words = (
        lexicon.select(xxhash64("word").alias("hash"), "count", "ids")
        .repartitionByRange("hash")
        .withColumn("words", count("*").over(Window.partitionBy("hash")))
        .filter((col("words") == 1) & (tier >= min_tier))
        .orderBy("hash")
        .select("hash", "ids")
        .toArrow()
    )
    return frequent_words.combine_chunks(), len(frequent_words) == lexicon.count()


def _find_word_indices(frequent_words: pa.Table, words: pa.Array) -> np.ndarray:
    """Return each word's row index in ``frequent_words``, or -1 if it is not found."""
    unsigned_hashes = (
        xxh64_intdigest(word, _SPARK_HASH_SEED) for word in as_bytes(words)
    )
    hashes = np.fromiter(unsigned_hashes, np.uint64).view(np.int64)
    known_hashes = frequent_words["hash"].to_numpy()
    order = np.argsort(hashes)
    starts, ends = np.empty((2, len(hashes)), np.int64)
    starts[order], ends[order] = (
        np.searchsorted(known_hashes, hashes[order], side) for side in ("left", "right")
    )
    return np.where(starts < ends, starts, -1)


def _encode_batch(
    batch: pa.RecordBatch, pre_tokenizer: PreTokenizer, frequent_words: pa.Table
) -> dict:
    """Concatenate the token ids of each text's words, looked up in ``frequent_words`` or the ``rare`` column."""
    words = pre_tokenizer.cut(batch["text"])
    rare_entries = batch["rare"].flatten()
    frequent_indices = _find_word_indices(frequent_words, words.distinct)
    encodings = pa.concat_arrays(
        [
            rare_entries.field("ids"),
            *frequent_words["ids"].take(frequent_indices[frequent_indices >= 0]).chunks,
        ]
    )
    rare_indices = (
        pc.index_in(words.distinct, rare_entries.field("word")).fill_null(0).to_numpy()
    )
    encoding_indices = np.where(
        frequent_indices >= 0,
        len(rare_entries) + np.cumsum(frequent_indices >= 0) - 1,
        rare_indices,
    )
    binary_encodings = ragged.to_binary(
        encodings.flatten().to_numpy(),
        ragged.sizes_to_offsets(encodings.value_lengths()),
    )
    ids, offsets = ragged.from_binary(
        binary_encodings.take(encoding_indices).take(words.codes), np.int32
    )
    return {
        "doc_id": batch["doc_id"],
        "ids": ragged.to_lists(ids, offsets[words.bounds]),
    }
