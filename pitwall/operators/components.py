"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration gives every node a random rank and merges it into the lowest-ranked node it is known to be
connected to. Even a long chain shrinks by a constant factor per iteration, so the iteration count is logarithmic
and each one handles less data than the last. Tasks resolve transitive connections within each block of edges,
not just direct neighbours, which saves iterations. Contraction repeats until no edges remain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import join_skewed
from pitwall.scratch import materialize

# Maximum number of edges that a task holds in memory at once.
BLOCK_EDGES = 250_000


def group_members(
    members: DataFrame, edges: DataFrame, block_size: int = BLOCK_EDGES
) -> DataFrame:
    """Group the (id, node) rows of `members` by the connected components of `edges` (source, target).

    Returns (id, group_id, group_size), where group_id is the group's smallest id.
    """
    labelled = materialize(
        relabel(members, "node", connected_components(edges, block_size))
    )
    groups = labelled.groupBy("node").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_skewed(labelled, groups, "node").select("id", "group_id", "group_size")


def connected_components(
    edges: DataFrame, block_size: int = BLOCK_EDGES, seed: int = 0
) -> DataFrame:
    """Return (node, root) for each endpoint in `edges` (source, target). A component's root is one of its nodes."""
    edges = materialize(
        edges.select("source", "target")
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )
    if edges.isEmpty():
        return edges.toDF("node", "root").limit(0)
    ranked = edges.select(
        "*",
        *(
            F.xxhash64(column, F.lit(seed)).alias(f"{column}_rank")
            for column in edges.columns
        ),
    )
    candidate_roots = ranked.mapInArrow(
        lambda batches: map(_find_block_roots, _iter_edge_blocks(batches, block_size)),
        "node bigint, root bigint, rank bigint",
    )
    roots = materialize(
        candidate_roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
    )
    contracted = relabel(
        relabel(edges, "source", roots), "target", roots, keyed_like=edges
    )
    return relabel(
        roots, "root", connected_components(contracted, block_size, seed + 1)
    )


def relabel(
    df: DataFrame, column: str, roots: DataFrame, keyed_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    joined = join_skewed(df, lookup, column, "left", keyed_like)
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _iter_edge_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    buffer, num_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, block_size):
            chunk = batch.slice(start, block_size)
            if num_buffered + chunk.num_rows > block_size:
                yield pa.Table.from_batches(buffer)
                buffer, num_buffered = [], 0
            buffer.append(chunk)
            num_buffered += chunk.num_rows
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_block_roots(block: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its connected component, using only the edges in `block`."""
    endpoints = np.concatenate([block["source"], block["target"]])
    endpoint_ranks = np.concatenate([block["source_rank"], block["target_rank"]])
    nodes, first_indexes, inverse_indexes = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(endpoint_ranks[first_indexes])
    nodes = nodes[rank_order]
    ranks = endpoint_ranks[first_indexes][rank_order]
    sources, targets = np.argsort(rank_order)[inverse_indexes].reshape(2, -1)

    root = np.arange(len(nodes))
    while (root[sources] != root[targets]).any():
        lower, higher = np.sort([root[sources], root[targets]], axis=0)
        np.minimum.at(root, higher, lower)
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes[root], "rank": ranks[root]})
