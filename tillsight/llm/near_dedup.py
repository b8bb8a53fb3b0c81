"""Near-duplicate detection using a Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node of a random tree samples positions in the MinHash signature and routes each of its documents to the
child for its token at each sampled position. Similar documents tend to collide, while others separate quickly.
Small nodes are compared exhaustively on full shingle sets, oversized (``crowded``) nodes are split further, and
independent trees recover the pairs that a single tree misses.

Only connected components are needed, so documents already known to be connected need no comparison. A node with
a single component is pruned, and a node counts as small if few of its documents are outside its largest
component. The cost of a huge cluster of near-duplicates is therefore linear in its size, and each task emits
only a spanning forest rather than all matching pairs.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillsight.llm import ragged
from tillsight.llm.components import connected_components
from tillsight.llm.shingles import SIGNATURE_TOKENS, TOKEN_DTYPE, ShingleSets
from tillsight.llm.tasks import map_batches
from tillsight.llm.words import combine_hashes
from tillsight.plans.joins import broadcast_if_small, materialize_ids, join_summary
from tillsight.plans.lineage import materialize_to_parquet

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"
_MEMBER_SCHEMA = "node long, doc_id long, component_id long, weight long"
_LINK_SCHEMA = "doc_id long, component_id long"
# Weight documents by shingle count so that each cell's memory usage is bounded too.
_SHINGLES_PER_WEIGHT = 1024


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for the Chosen Path join.

    ``recall`` is the probability of finding a pair that is right at the threshold and reaches ``max_depth``.
    Most pairs are resolved after the first ``levels_per_step`` levels and are far less likely to be missed.
    A task compares at most about twice ``small_node`` documents.
    """

    percent: int = 75
    shingle_words: int = 5
    recall: float = 0.999
    small_node: int = 512
    levels_per_step: int = 4
    max_depth: int = 12

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 1 to 100, and recall between 0 and 1"
            )

    @property
    def trees(self) -> int:
        """Number of trees needed for the target recall, given the probability that one tree misses a pair."""
        similarity = self.percent / 100
        branches, extra_branch_prob = divmod(1 / similarity, 1)
        miss_prob = 0.0
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - similarity * (1 - miss_prob)
            miss_prob = branch_miss_prob**branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    def sketch(self, batch: pa.RecordBatch) -> dict:
        sets = ShingleSets(batch["text"], self.shingle_words)
        return dict(
            doc_id=batch["doc_id"],
            n_shingles=sets.sizes,
            digest=sets.digests(),
            signature=sets.signatures(),
        )

    def descend(self, batch: pa.RecordBatch) -> dict:
        """Route documents to descendants of their ``nodes``. Each node samples 1 / similarity positions on average."""
        tokens = ragged.from_binary(batch["signature"], TOKEN_DTYPE)[0].reshape(
            -1, SIGNATURE_TOKENS
        )
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        rows = batch["nodes"].value_parent_indices().to_numpy()
        for _ in range(self.levels_per_step):
            branches = (
                100 / self.percent + combine_hashes(nodes, 0) / 2.0**64
            ).astype(np.int64)
            rows = np.repeat(rows, branches)
            branch_hashes = combine_hashes(
                np.repeat(nodes, branches), ragged.ranges(1, branches).astype(np.uint64)
            )
            nodes = combine_hashes(
                branch_hashes, tokens[rows, branch_hashes % SIGNATURE_TOKENS]
            )
        passthrough_columns = {
            name: batch[name].take(rows)
            for name in ("doc_id", "component_id", "weight")
        }
        return {"node": nodes.view(np.int64)} | passthrough_columns

    def compare(self, cell: pa.Table) -> pa.Table:
        """Compare all pairs in a cell and link each document to the first one in its local connected component."""
        adjacency = ShingleSets(cell["text"], self.shingle_words).similar(self.percent)
        ids = cell["doc_id"].to_numpy()
        roots = np.arange(len(cell), dtype=np.int32)
        while not np.array_equal(
            min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
        ):
            roots = np.minimum(min_roots, roots)[min_roots]
        is_linked = ids != ids[roots]
        return pa.table(
            {"doc_id": ids[is_linked], "component_id": ids[roots][is_linked]}
        )


def near_duplicate_groups(
    documents: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``search.percent`` percent.
    Every link is verified on the full shingle sets of untruncated texts. Null texts and texts without words are
    never linked. Rows that share an id are treated as one document with the links of all its texts. Rows with a
    null id are never linked and are kept with a null component. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    sketches = materialize_to_parquet(map_batches(texts, search.sketch, _SKETCH_SCHEMA))
    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    min_ids = eligible.groupBy("digest").agg(F.min("doc_id").alias("component_id"))
    exact_links = join_summary(
        eligible.select("digest", "doc_id"), min_ids, "digest"
    ).select("doc_id", "component_id")
    unique_sketches = materialize_to_parquet(
        eligible.groupBy("digest").agg(
            *(F.min(name).alias(name) for name in ("doc_id", "n_shingles", "signature"))
        )
    )
    components = _search_trees(texts, unique_sketches, exact_links, search)
    component = coalesce("component_id", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, preserving all columns."""
    duplicate_ids = materialize_ids(
        near_duplicate_groups(documents, search).filter(~col("kept")), "doc_id"
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _search_trees(
    texts: DataFrame,
    sketches: DataFrame,
    exact_links: DataFrame,
    search: ChosenPathConfig,
) -> DataFrame:
    """Traverse all trees together, a few levels per step, until no node is oversized or ``max_depth`` is reached."""
    components = texts.sparkSession.createDataFrame([], _LINK_SCHEMA).limit(0)
    frontier = sketches.withColumn(
        "nodes", sequence(lit(1), lit(search.trees)).cast("array<long>")
    )
    for depth in count(search.levels_per_step, search.levels_per_step):
        at_max_depth = depth >= search.max_depth
        members = materialize_to_parquet(
            _find_unresolved_members(frontier, components, search)
        )
        links = components.union(
            _compare_cells(
                _filter_to_members(texts, members),
                _cells(members, search, at_max_depth),
                search,
            )
        )
        oversized_members = members.filter("crowded")
        if at_max_depth or oversized_members.isEmpty():
            return connected_components(links.union(exact_links))
        components = broadcast_if_small(connected_components(links))
        pending_nodes = oversized_members.groupBy("doc_id").agg(
            collect_set("node").alias("nodes")
        )
        frontier = _filter_to_members(sketches, oversized_members).join(
            pending_nodes, "doc_id"
        )


def _filter_to_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Filter ``rows`` to the documents in ``members`` before large columns such as the text are shuffled."""
    return rows.join(
        materialize_ids(members.select("doc_id").distinct(), "doc_id"), "doc_id"
    )


def _find_unresolved_members(
    frontier: DataFrame, components: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Advance the frontier and return the members of nodes that span multiple components, with node statistics."""
    weight = least(
        ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT),
        lit(max(search.small_node // 4, 1)),
    )
    with_components = frontier.join(components, "doc_id", "left").select(
        "doc_id",
        "signature",
        "nodes",
        coalesce("component_id", "doc_id").alias("component_id"),
        weight.alias("weight"),
    )
    assignments = map_batches(with_components, search.descend, _MEMBER_SCHEMA)
    node_flags = assignments.groupBy("node").agg(
        (F.min("component_id") < F.max("component_id")).alias("mixed")
    )
    members = materialize_to_parquet(
        assignments.join(materialize_ids(node_flags.filter("mixed"), "node"), "node")
    )
    node_stats = (
        members.groupBy("node", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(
            F.sum("weight").alias("node_weight"),
            (F.sum("weight") - F.max("weight") > search.small_node).alias("crowded"),
            F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
        )
    )
    return join_summary(members, node_stats, "node")


def _assign_comparison_pools(
    members: DataFrame, search: ChosenPathConfig, at_max_depth: bool
) -> DataFrame:
    """Add the comparison ``pool`` of each member's node and that pool's number of ``slices``.

    Most trees produce the same candidates for a component, so nodes with the same largest component are pooled.
    Small nodes share a pool as long as their documents outside that component fit within the size limit.
    Oversized nodes are split across two pools, whose slices then overlap.
    """
    is_oversized = col("crowded")
    max_weight = search.small_node
    hub_key = when(is_oversized & at_max_depth, col("node")).otherwise(col("largest"))
    is_sliced = is_oversized | (col("component_id") == col("largest"))
    members = members.withColumns(
        {"hub": struct(is_oversized, hub_key.alias("name")), "sliced": is_sliced}
    )

    def sum_weights(sliced: bool, multiplier: Column | int) -> Column:
        return F.sum(when(col("sliced") == sliced, col("weight") * multiplier))

    n_pools = when(col("hub.crowded"), 2).when(sum_weights(False, 1) <= max_weight, 1)
    n_pools = n_pools.otherwise(ceil(sum_weights(False, col("nodes")) / max_weight))
    pool_weight = least(
        sum_weights(True, 1),
        greatest(sum_weights(True, col("nodes")) / n_pools, F.max("node_weight")),
    )
    hub_stats = (
        members.groupBy("hub", "doc_id", "sliced", "weight")
        .agg(F.count("*").alias("nodes"), F.max("node_weight").alias("node_weight"))
        .groupBy("hub")
        .agg(n_pools.alias("pools"), ceil(pool_weight / max_weight).alias("slices"))
    )
    return join_summary(members, hub_stats, "hub").withColumn(
        "pool", xxhash64("hub", pmod("node", "pools"))
    )


def _cells(
    members: DataFrame, search: ChosenPathConfig, at_max_depth: bool
) -> DataFrame:
    """Assign each pool's members to comparison cells of bounded size.

    In a small node, the largest component is hash-partitioned into slices and all other members are replicated
    to every slice. An oversized node is only partitioned, which links its near-duplicates before it is split.
    At the maximum depth, each pair of its slices forms a cell instead, so that all document pairs are compared.
    """
    is_oversized = col("crowded")
    n_slices = col("slices")
    slice_id = pmod(xxhash64("pool", "doc_id"), n_slices)
    all_slices = sequence(lit(0), n_slices - 1)
    slice_pairs = transform(
        all_slices,
        lambda other: least(slice_id, other) * n_slices + greatest(slice_id, other),
    )
    target_slices = (
        when(is_oversized & at_max_depth, slice_pairs)
        .when(col("sliced"), array(slice_id))
        .otherwise(all_slices)
    )
    assignments = _assign_comparison_pools(members, search, at_max_depth).select(
        "doc_id", "pool", explode(target_slices).alias("slice")
    )
    return assignments.select("doc_id", xxhash64("pool", "slice").alias("cell"))


def _compare_cells(
    texts: DataFrame, cells: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    cell_texts = texts.join(cells.distinct(), "doc_id")
    return cell_texts.groupBy("cell").applyInArrow(
        lambda cell: search.compare(cell.sort_by("doc_id")), _LINK_SCHEMA
    )
