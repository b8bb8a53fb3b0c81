"""Subword segmentation using a lattice built with relational operators.

Each word's substrings, up to the maximum piece length, are joined to the piece table. The matches form the
edges of the word's lattice. They are grouped by word and reduced to the best path with ``aggregate``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_remove,
    broadcast,
    col,
    collect_list,
    concat,
    conv,
    explode,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tillsight.llm.corpus import constant_array, bind_once
from tillsight.llm.piece_model import PieceModel
from tillsight.plans.lineage import materialize_to_parquet
from tillsight.session import with_settings

# Each task aggregates the edges for this many characters in memory.
_CHARACTERS_PER_TASK = 200_000
_IN_MEMORY_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
        _CHARACTERS_PER_TASK
    )
}
# String indexing and array insertion are O(n), so long words are processed in chunks.
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class _PackedEdge:
    """An edge packed into a long, which groups and sorts much faster than a struct. Sorts by end, longest first."""

    packed: Column
    model: PieceModel

    @staticmethod
    def pack(end: Column, length: Column, row: Column) -> Column:
        return (
            shiftleft(end.cast("long"), 32)
            + shiftleft((255 - length).cast("long"), 24)
            + row
        )

    @property
    def end(self) -> Column:
        return shiftright(self.packed, 32)

    @property
    def start(self) -> Column:
        return self.end + shiftright(self.packed, 24).bitwiseAND(255) - 255

    @property
    def row(self) -> Column:
        """The piece's row index in the piece table."""
        return self.packed.bitwiseAND(2**24 - 1)

    def fact(self, col_name: str, data_type: str = "int") -> Column:
        return constant_array(self.model.pieces[col_name].to_pylist(), data_type)[
            self.row
        ]


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and the token ``ids`` of its best segmentation.

    Each word is segmented in full within a single task, regardless of its length.
    """
    spark = words.sparkSession
    pieces = model.pieces["piece"]
    piece_table = spark.createDataFrame(
        pa.table({"piece": pieces, "row": range(len(pieces))})
    )
    num_partitions = (
        words.agg(F.sum(F.length("word"))).first()[0] or 0
    ) // _CHARACTERS_PER_TASK
    end, suffix_length = col("end"), col("reach")
    # Key edges by two hashes of the word so that rows stay small regardless of word length.
    keyed = words.select(
        "*", xxhash64("word").alias("key"), xxhash64(lit(1), "word").alias("check")
    )
    substrings = (
        _with_suffixes(
            keyed.repartition(
                max(num_partitions, spark.sparkContext.defaultParallelism), "key"
            ),
            _get_max_piece_length(model),
        )
        .withColumn("word", when(end == 1, col("word")))
        .withColumn("first", explode(sequence(lit(1), suffix_length)))
        .withColumn("piece", substr("tail", "first"))
    )
    edges = sort_array(
        collect_list(
            _PackedEdge.pack(end, suffix_length - col("first") + 1, col("row"))
        )
    )
    # Only the first edge carries the word. Unlike ``collect_list``, ``first`` would recopy it for each later edge.
    word = collect_list("word")[0]
    lattices = (
        substrings.join(broadcast(piece_table), "piece", "left")
        .filter(col("row").isNotNull() | (end == 1))
        .groupBy("key", "check", "count")
        .agg(word.alias("word"), edges.alias("edges"))
    )
    ids = when(size("edges") > 0, _find_best_path(col("edges"), model)).otherwise(
        _byte_fallback_ids(model)
    )
    with with_settings(spark, _IN_MEMORY_AGGREGATION_CONF):
        return materialize_to_parquet(
            lattices.select("word", "count", ids.alias("ids"))
        )


def _get_max_piece_length(model: PieceModel) -> int:
    return pc.max(pc.utf8_length(model.pieces["piece"])).as_py()


def _with_suffixes(words: DataFrame, max_length: int) -> DataFrame:
    """Explode each word into one row per ``end`` position, with the ``reach`` characters ending there as ``tail``."""
    chunk_start, end = col("stretch"), col("end")
    offset = greatest(chunk_start - max_length, lit(0))
    # The generator for ``end`` must reference ``excerpt``, or codegen recomputes the substring for every position.
    return (
        words.withColumn(
            "stretch", explode(sequence(lit(1), F.length("word"), lit(_CHUNK_SIZE)))
        )
        .withColumn(
            "excerpt",
            substr("word", offset + 1, chunk_start + _CHUNK_SIZE - 1 - offset),
        )
        .withColumn("end", explode(sequence(chunk_start, offset + F.length("excerpt"))))
        .withColumn("reach", least(end, lit(max_length)))
        .withColumn("tail", substr("excerpt", end - offset - col("reach") + 1, "reach"))
    )


def _aggregate_with_lookback(
    values: Column,
    initial: Column,
    merge: Callable[[Column, Column], Column],
    lookback: int,
) -> Column:
    """Run ``aggregate`` with a ``merge`` that accesses only the first ``lookback`` entries of an array accumulator.

    The remaining entries are split off once per chunk of values to avoid copying them at every step.
    """

    def aggregate_chunk(acc: Column, chunk_start: Column) -> Column:
        head = aggregate(
            F.slice(values, chunk_start, _CHUNK_SIZE), F.slice(acc, 1, lookback), merge
        )
        return concat(head, F.slice(acc, lookback + 1, size(acc)))

    return aggregate(
        sequence(lit(1), size(values), lit(_CHUNK_SIZE)), initial, aggregate_chunk
    )


def _byte_fallback_ids(model: PieceModel) -> Column:
    """Return byte token ids for a word with no edges, which is always a single out-of-vocabulary character."""
    hex_bytes = regexp_extract_all(F.hex("word"), lit(".."), 0)
    return transform(
        hex_bytes,
        lambda byte: constant_array(model.byte_ids, "int")[
            conv(byte, 16, 10).cast("int")
        ],
    )


def _find_best_path(edges: Column, model: PieceModel) -> Column:
    """Run Viterbi decoding: find the best incoming edge at each position, then backtrack from the end."""

    def keep_highest_score(best: Column, packed: Column) -> Column:
        edge = _PackedEdge(packed, model)
        last_end = _PackedEdge(best[0]["edge"], model).end
        score = best[last_end - edge.start]["score"] + edge.fact("score", "double")
        has_same_end = edge.end == last_end
        previous = F.slice(best, has_same_end.cast("int") + 1, size(best))
        updated = array_prepend(
            previous, struct(score.alias("score"), packed.alias("edge"))
        )
        return when(has_same_end & (best[0]["score"] >= score), best).otherwise(updated)

    def keep_longest_valid(best: Column, packed: Column) -> Column:
        edge = _PackedEdge(packed, model)
        previous_row = _PackedEdge(best[edge.fact("back") - 1], model).row
        is_valid = (previous_row >= edge.fact("low", "long")) & (
            previous_row <= edge.fact("high", "long")
        )
        is_new_end = packed > best[0].bitwiseOR(2**32 - 1)
        return when(is_new_end & is_valid, array_prepend(best, packed)).otherwise(best)

    def backtrack_step(path: Column, packed: Column) -> Column:
        is_predecessor = (
            _PackedEdge(path[0], model).start == _PackedEdge(packed, model).end
        )
        return when(is_predecessor, array_prepend(path, packed)).otherwise(path)

    def backtrack(best: Column) -> Column:
        path = _aggregate_with_lookback(best, F.slice(best, 1, 1), backtrack_step, 1)
        return transform(
            array_remove(path, sentinel),
            lambda packed: _PackedEdge(packed, model).fact("id"),
        )

    sentinel = lit(0).cast("long")
    lookback = _get_max_piece_length(model) + 1
    if not model.is_unigram:
        return bind_once(
            _aggregate_with_lookback(
                edges, array(sentinel), keep_longest_valid, lookback
            ),
            backtrack,
        )
    initial = array(struct(lit(0.0).alias("score"), sentinel.alias("edge")))
    return bind_once(
        _aggregate_with_lookback(edges, initial, keep_highest_score, lookback)["edge"],
        backtrack,
    )
