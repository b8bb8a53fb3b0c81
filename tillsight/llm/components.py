"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tillsight.llm.tasks import Batches, map_partitions
from tillsight.plans.joins import join_summary
from tillsight.plans.lineage import RollingTable, materialize

EDGES_PER_TASK = 500_000


def connected_components(
    pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``doc_id`` to the smallest id in its component (``component_id``), omitting self-mappings.

    ``pairs`` is an edge list with two id columns. It is partitioned evenly, and each partition is first reduced
    to a star forest. Merging the stars takes a number of iterations logarithmic in the component size and uses
    only min aggregations and joins, so a component of any size stays distributed across tasks.
    """
    materialized = materialize(pairs)
    table = RollingTable()
    partitioned = materialized.repartition(materialized.count() // edges_per_task + 1)
    edges = table.replace(
        map_partitions(partitioned, _build_local_stars, "high long, low long")
    )
    while not _is_star_forest(edges):
        edges = table.replace(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def _build_local_stars(batches: Batches) -> Batches:
    """Connect each id to the smallest id in its partition-local component, using hooking and pointer jumping."""
    edges = np.concatenate(
        [
            np.empty((0, 2), np.int64),
            *(np.column_stack(batch.columns) for batch in batches),
        ]
    )
    ids, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = ids != ids[roots]
    yield pa.record_batch({"high": ids[is_leaf], "low": ids[roots][is_leaf]})


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    with_min_neighbour = join_summary(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return with_min_neighbour.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    with_min_neighbour = join_summary(edges, _get_min_neighbours(edges), "high")
    return with_min_neighbour.select(
        source.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
