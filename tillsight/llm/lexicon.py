"""Compute exact word counts for a corpus and encode its documents as symbols for a recurrent network.

The most frequent words get dedicated symbols. All other words are hashed by prefix into shared symbols, whose
probability is split among their words in proportion to smoothed counts. The vocabulary is never truncated:
the counts stay in a distributed table that each block of documents queries for its words.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    desc,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from tillsight.llm import ragged
from tillsight.llm.blocks import (
    MESSAGE_SCHEMA,
    DocumentBlocks,
    build_messages,
    build_replies,
    get_shard_ranges,
)
from tillsight.llm.recurrent import END_SYMBOL
from tillsight.llm.tasks import map_batches
from tillsight.llm.words import Words, as_bytes, split_words
from tillsight.plans.lineage import materialize_to_parquet

SMOOTHING = 0.1
SYMBOL_DTYPE = np.dtype("<u2")
_ENTRY_DTYPE = np.dtype([("count", "<i8"), ("symbol", SYMBOL_DTYPE)])
_ENCODED_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, spelling double, symbols binary"


@dataclass(frozen=True)
class TokenTotals:
    """Training set counts: total tokens, distinct tokens, end tokens, and the smoothed count of each symbol."""

    tokens: int
    types: int
    ends: int
    masses: np.ndarray


def encode_documents(
    documents: DataFrame, num_symbols: int, block_bytes: int
) -> tuple[DataFrame, TokenTotals]:
    """Encode documents with ``doc_id``, ``held_out`` and ``text`` columns as sequences of ``symbols``.

    The result also includes ``n_tokens``, ``n_known``, the unigram ``base_score``, and ``spelling``, the log10
    probability of the words given their symbols.
    """
    vocab, totals = _count_words(documents, num_symbols)
    blocks = DocumentBlocks(documents, block_bytes)
    lookup = _BlockLookup(blocks.count, totals)
    shards = vocab.withColumn(
        "shard", shiftright(crc32("word") * blocks.count, 32)
    ).groupBy("shard")
    replies = (
        blocks.ask(lookup.ask)
        .groupBy("shard")
        .cogroup(shards)
        .applyInArrow(_look_up_shard_words, MESSAGE_SCHEMA)
    )
    return (
        materialize_to_parquet(blocks.receive(replies, lookup.spell, _ENCODED_SCHEMA)),
        totals,
    )


def _split_lowercase_words(documents: pa.Table | pa.RecordBatch) -> Words:
    return split_words(pc.ascii_lower(documents["text"]))


def _count_words(
    documents: DataFrame, num_symbols: int
) -> tuple[DataFrame, TokenTotals]:
    """Return every ``word`` in the corpus with its training set ``count`` and ``symbol``, plus the token totals."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = _split_lowercase_words(batch)
        is_training = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), words.sizes
        )
        counts = np.bincount(words.codes[is_training], minlength=len(words.distinct))
        return {"word": words.distinct.cast(pa.binary()), "count": counts}

    partial_counts = map_batches(
        documents.select("held_out", "text"), count_batch, "word binary, count long"
    )
    counts = materialize_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    top_words = (
        counts.filter(col("count") > 0)
        .orderBy(desc("count"), "word")
        .limit(num_symbols // 2)
        .toArrow()["word"]
    )
    first_shared = END_SYMBOL + 1 + len(top_words)
    dedicated_symbols = documents.sparkSession.createDataFrame(
        pa.table({"word": top_words, "symbol": np.arange(END_SYMBOL + 1, first_shared)})
    )
    shared_symbol = first_shared + pmod(
        xxhash64(substring("word", 1, 2)), num_symbols - first_shared
    )
    vocab = counts.join(broadcast(dedicated_symbols), "word", "left").withColumn(
        "symbol", coalesce("symbol", shared_symbol)
    )

    num_end_tokens = documents.filter(~col("held_out")).count()
    token_counts, type_counts = np.zeros((2, num_symbols), np.int64)
    token_counts[END_SYMBOL], type_counts[END_SYMBOL] = (
        num_end_tokens,
        num_end_tokens > 0,
    )
    for symbol, *sums in (
        vocab.groupBy("symbol")
        .agg(F.sum("count"), count_if(col("count") > 0))
        .collect()
    ):
        token_counts[symbol], type_counts[symbol] = sums
    # Each shared symbol reserves one extra outcome for words not seen in training.
    outcomes = np.where(np.arange(num_symbols) < first_shared, 1, type_counts + 1)
    return vocab, TokenTotals(
        int(token_counts.sum()),
        int(type_counts.sum()),
        num_end_tokens,
        token_counts + SMOOTHING * outcomes,
    )


def _look_up_shard_words(received: pa.Table, shard: pa.Table) -> pa.Table:
    requested = pc.split_pattern(received["body"], " ").combine_chunks()
    matches = shard.take(
        pc.index_in(requested.flatten(), shard["word"].combine_chunks())
    )
    entries = np.rec.fromarrays(
        [matches[name].to_numpy() for name in _ENTRY_DTYPE.names], _ENTRY_DTYPE
    )
    return build_replies(
        received,
        ragged.to_binary(
            entries, ragged.sizes_to_offsets(requested.value_lengths().to_numpy())
        ),
    )


@dataclass(frozen=True)
class _BlockLookup:
    """Builds a block's vocabulary lookup requests and encodes its documents from the replies."""

    shards: int
    totals: TokenTotals

    @staticmethod
    def _in_shard_order(words: Words) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.fromiter(map(zlib.crc32, as_bytes(words.distinct)), np.uint64) << 32
        keys = pa.record_batch({"hash": hashes, "word": words.distinct})
        return (
            pc.sort_indices(
                keys, [(name, "ascending") for name in keys.column_names]
            ).to_numpy(),
            hashes,
        )

    def ask(self, block: pa.Table) -> pa.Table:
        words = _split_lowercase_words(block)
        order, hashes = self._in_shard_order(words)
        shards, offsets = get_shard_ranges(hashes[order], self.shards)
        requested = ragged.to_lists(
            words.distinct.cast(pa.binary()).take(order), offsets
        )
        return build_messages(block, shards, pc.binary_join(requested, b" "))

    def spell(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        words = _split_lowercase_words(block)
        totals = self.totals
        # Treat the end token as one extra entry in the lookup array.
        entries = np.full(
            len(words.distinct) + 1, np.array((totals.ends, END_SYMBOL), _ENTRY_DTYPE)
        )
        entries[self._in_shard_order(words)[0]] = ragged.from_binary(
            replies["body"], _ENTRY_DTYPE
        )[0]
        codes = np.insert(words.codes, words.bounds[1:], len(words.distinct)).astype(
            np.intp
        )
        offsets = ragged.sizes_to_offsets(words.sizes + 1)
        smoothed_counts = entries["count"] + SMOOTHING
        word_stats = {
            "n_known": entries["count"] > 0,
            "base_score": np.log10(
                smoothed_counts / (totals.tokens + SMOOTHING * (totals.types + 1))
            ),
            "spelling": np.log10(smoothed_counts / totals.masses[entries["symbol"]]),
        }
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": np.diff(offsets),
            }
            | {
                name: ragged.segment_sums(values[codes], offsets)
                for name, values in word_stats.items()
            }
            | {"symbols": ragged.to_binary(entries["symbol"][codes], offsets)}
        )
