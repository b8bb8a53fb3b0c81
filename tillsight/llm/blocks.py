"""Sharded lookup of every word or window of a corpus in a table that is too large to broadcast.

Documents are hash-partitioned into blocks of a few megabytes, and the table into the same number of shards.
Each block sends each shard one request with its distinct keys, so a hot key adds only one entry per block
to its shard. The shard returns one value per key in request order, so no IDs or positions are shuffled.
Larger corpora get more blocks and shards rather than larger ones. Block assignment depends only on row
content, so a retried task sends the same requests and expects the same replies.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.llm.corpus import empty_if_null
from tillsight.llm.tasks import BATCH_BYTES, prepare_workers

MESSAGE_SCHEMA = "block long, shard long, body binary"
_BYTES_PER_ROW = 64


class DocumentBlocks:
    """Documents hash-partitioned by ``doc_id`` and ``text`` into ``count`` blocks.

    All passes within one query plan reuse the same shuffle.
    """

    def __init__(self, rows: DataFrame, block_bytes: int = BATCH_BYTES):
        prepare_workers(rows.sparkSession)
        total_bytes = (
            rows.agg(
                F.sum(octet_length(empty_if_null("text")) + _BYTES_PER_ROW)
            ).first()[0]
            or 0
        )
        self.count = max(
            total_bytes // block_bytes + 1,
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        self._blocks = rows.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), self.count)
        ).groupBy("block")

    def ask(self, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Apply ``func`` to each block to build its lookup requests."""
        return self._blocks.applyInArrow(lambda block: func(block), MESSAGE_SCHEMA)

    def receive(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its replies and apply ``func``, passing the replies sorted by shard."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        cogrouped = self._blocks.cogroup(replies.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_replies: func(
                block, block_replies.sort_by("shard")
            ).cast(arrow_schema),
            schema,
        )


def process_shard_messages(
    requests: DataFrame, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``func`` to each shard's requests and return the replies."""
    return requests.groupBy("shard").applyInArrow(
        lambda shard_requests: func(shard_requests), MESSAGE_SCHEMA
    )


def get_shard_ranges(
    sorted_hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard IDs for ascending 64-bit hashes, and the offsets bounding each shard's slice."""
    shard_ids = ((sorted_hashes >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)
    start_offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[start_offsets], np.append(start_offsets, len(shard_ids))


def build_messages(
    block: pa.Table, shard_ids: np.ndarray, payloads: pa.Array
) -> pa.Table:
    """Build one request from the block to each of the given shards."""
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shard_ids)),
            "shard": shard_ids,
            "body": payloads,
        }
    )


def build_replies(requests: pa.Table, payloads: pa.Array) -> pa.Table:
    """Build one reply for each of a shard's requests."""
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"], "body": payloads}
    )
