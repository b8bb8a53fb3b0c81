"""Score documents by their likelihood under a recurrent language model trained on the corpus itself.

Training covers every token of every training document. Documents are hashed into a few cohorts. For each
cohort, every task trains its own model replica, and the replicas are averaged to initialise the next round.
"""

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tillsight.llm import ragged
from tillsight.llm.adam import Adam
from tillsight.llm.lexicon import SYMBOL_DTYPE, TokenTotals, encode_documents
from tillsight.llm.recurrent import Network, NetworkShape
from tillsight.llm.tasks import BATCH_BYTES, Batches, map_partitions

_WEIGHTED_SUM_SCHEMA = "tokens long, weighted binary"
_SCORED_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
# Fan-in for tree aggregation of model parameters, and the maximum number of partial sums collected to the driver.
_FAN_IN = 64
_BATCHES_PER_CONCAT = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Network shape and training schedule.

    Replicas can be averaged only once their hidden units are aligned, so a single task first runs ``warm_up_passes``
    over about ``warm_up_tokens`` tokens. The ``cohorts`` then cover all tokens with a decaying learning rate.
    """

    shape: NetworkShape = NetworkShape()
    warm_up_tokens: int = 400_000
    warm_up_passes: int = 2
    cohorts: int = 3
    rate: float = 0.01


def score_documents(
    documents: DataFrame,
    held_out: Column,
    config: TrainingConfig = TrainingConfig(),
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and return every row's log10 probability as ``score``.

    Tokens are the ASCII-lowercased words plus one end token. The result also includes ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and ``base_score``, the log10
    probability under a smoothed unigram baseline.

    Null or empty text yields only the end token. The hidden state is carried through text of any length. Each
    row is a separate document, even with a null or duplicate id; a null ``held_out`` is treated as false. With no
    training rows, all symbols are equally likely. Other columns are ignored, and empty input returns no rows.
    """
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    inputs = documents.select(col("doc_id").cast("long"), is_held_out, "text")
    encoded, totals = encode_documents(inputs, config.shape.symbols, block_bytes)
    network = _train(encoded.filter(~col("held_out")), totals, config)

    def score_batch(batch: pa.RecordBatch) -> dict:
        symbols, offsets = ragged.from_binary(batch["symbols"], SYMBOL_DTYPE)
        log_probs = ragged.segment_sums(
            network.log_likelihoods(symbols, offsets), offsets
        ) / math.log(10)
        return {
            name: batch[name] for name in ("doc_id", "held_out", "n_tokens", "n_known")
        } | {
            "train_tokens": np.full(len(batch), totals.tokens),
            "base_score": batch["base_score"],
            "score": log_probs + batch["spelling"].to_numpy(),
        }

    return map_partitions(
        encoded,
        lambda batches: map(
            pa.record_batch, map(score_batch, _concat_batches(batches))
        ),
        _SCORED_SCHEMA,
    )


def _concat_batches(batches: Batches) -> Batches:
    """Concatenate batches in small groups, since scoring a batch takes one step per token of its longest document."""
    while group := list(islice(batches, _BATCHES_PER_CONCAT)):
        yield pa.concat_batches(group)


def _train(encoded: DataFrame, totals: TokenTotals, config: TrainingConfig) -> Network:
    def select_bucket(bucket: int, num_buckets: int) -> DataFrame:
        return encoded.filter(
            pmod(xxhash64("doc_id", "n_tokens"), num_buckets) == bucket
        ).select("symbols")

    warm_up_sample = select_bucket(
        0, totals.tokens // config.warm_up_tokens + 1
    ).repartition(1)
    network = Network.untrained(config.shape, totals.masses)
    shuffled_sample = warm_up_sample.sortWithinPartitions(xxhash64("symbols"))
    network = _train_and_average_replicas(
        network, shuffled_sample, config.rate, config.warm_up_passes
    )
    for cohort in range(config.cohorts):
        network = _train_and_average_replicas(
            network,
            select_bucket(cohort, config.cohorts),
            config.rate / 2 ** (cohort + 1),
        )
    return network


def _train_and_average_replicas(
    network: Network, documents: DataFrame, learning_rate: float, passes: int = 1
) -> Network:
    """Train one replica per partition and average their parameters, weighted by token count."""

    def train_partition(batches: Batches) -> Batches:
        replica = Network(network.shape, network.values)
        num_tokens = 0
        optimiser = Adam([replica.values])
        for batch in batches:
            symbols, _ = ragged.from_binary(batch["symbols"], SYMBOL_DTYPE)
            num_tokens += len(symbols)
            for _ in range(passes):
                replica.train(symbols, optimiser, learning_rate)
        yield from _weighted_sum(
            num_tokens, replica.values.astype(np.float64) * num_tokens
        )

    partial_sums = map_partitions(documents, train_partition, _WEIGHTED_SUM_SCHEMA)
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    while num_partitions > _FAN_IN:
        partial_sums = map_partitions(
            partial_sums.repartition(num_partitions), _add_up, _WEIGHTED_SUM_SCHEMA
        )
        num_partitions = math.ceil(num_partitions / _FAN_IN)
    collected = map_partitions(
        partial_sums.repartition(num_partitions), _add_up, _WEIGHTED_SUM_SCHEMA
    ).toArrow()
    for total in _add_up(collected.to_batches()):
        return Network(
            network.shape,
            ragged.from_binary(total["weighted"], np.float64)[0]
            / total["tokens"][0].as_py(),
        )
    return network


def _add_up(batches: Batches) -> Batches:
    num_tokens = weighted_params = 0
    for batch in filter(len, batches):
        num_tokens += batch["tokens"].to_numpy().sum()
        weighted_params += (
            ragged.from_binary(batch["weighted"], np.float64)[0]
            .reshape(len(batch), -1)
            .sum(axis=0)
        )
    return _weighted_sum(num_tokens, weighted_params)


def _weighted_sum(num_tokens: int, weighted_params: np.ndarray) -> Batches:
    if num_tokens:
        yield pa.record_batch(
            {"tokens": [int(num_tokens)], "weighted": [weighted_params.tobytes()]}
        )
