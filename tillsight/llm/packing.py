"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillsight.llm import ragged
from tillsight.llm.corpus import pack_other_columns
from tillsight.llm.packing_plan import Placement, plan_packing
from tillsight.llm.tasks import map_batches
from tillsight.llm.tokenizing import broadcast_tokenizer, worker_encoder
from tillsight.plans.lineage import materialize

SEQUENCE_CAPACITY = 4096


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of ``capacity``; only the last may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (token ids as little-endian 32-bit integers).
    A null or empty text produces only the EOS token. Each row is a separate document, even if its id is null or
    duplicated. Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = worker_encoder(tokenizer_broadcast.value).encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        row_indices = ragged.parent_indices(ragged.sizes_to_offsets(piece_counts))
        piece_indices = ragged.ranges(0, piece_counts)
        lengths = np.minimum(
            token_counts[row_indices] - piece_indices * capacity, capacity
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": ragged.to_binary(
                np.insert(ids, offsets[1:], eos_id), ragged.sizes_to_offsets(lengths)
            ),
        }

    texts = documents.select(col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, n_groups: int = 256
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` within that sequence. Both are zero-based and contiguous.

    Pieces longer than a quarter or a third of the capacity are rounded up within ``n_groups`` equal-sized groups.
    The few rounded sizes are packed optimally and replaced with actual pieces, and the rest are packed by best fit.
    The plan is computed from the length histogram (at most ``capacity`` rows) and then joined to the pieces.

    Raises an error unless pieces have ``doc_id``, ``piece`` and a ``length`` between 1 and the capacity.
    Ties in length are broken by id, and duplicate rows are placed separately. Existing ``sequence_id`` and
    ``offset`` columns are replaced; other columns pass through. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    row_struct = pack_other_columns(pieces, "sequence_id", "offset").alias("row")
    hashed = materialize(
        pieces.select(
            col("length").cast("long"),
            xxhash64("doc_id", "piece").alias("lot"),
            row_struct,
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(hashed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # The capacity bounds the plan size: each length splits only a few sequence ranges, and each further placement
    # halves a range's remaining capacity.
    placements = np.array(
        plan_packing(histogram, capacity, n_groups), np.int64
    ).reshape(-1, len(Placement._fields))
    plan = spark.createDataFrame(pa.table(list(placements.T), names=Placement._fields))

    relative_rank = col("rank") - col("first_rank")
    return (
        _rank_within_length(hashed)
        .join(broadcast(plan), "length")
        .filter((relative_rank >= 0) & (relative_rank < col("pieces")))
        .select(
            "row.*",
            expr("first_sequence + (rank - first_rank) DIV each").alias("sequence_id"),
            (col("first_offset") + relative_rank % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0 by their ``lot`` hash, salting by hash range to avoid skew."""
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn(
        "salt", shiftright("lot", 64 - n_partitions.bit_length())
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("earlier", cumulative_count - col("count"))
    )
    rank_in_salt = row_number().over(
        Window.partitionBy("length", "salt").orderBy("lot", xxhash64("row"))
    )
    return salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", col("earlier") + rank_in_salt - 1
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
