"""Graph algorithms that resolve transitive links between records in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    size,
    sort_array,
)

from claimsieve.operators.joins import join_lookup
from claimsieve.operators.reshape import stack
from claimsieve.session import materialize, materialize_with_total

# Maximum number of edges a task holds in memory at a time.
LINKS_PER_CHUNK = 2_000_000


def build_edges_by_shared_key(
    rows: DataFrame, node: str, keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return (``source``, ``target``) edges between nodes that match on any of ``keys``. Keys with nulls never match.

    Each node is linked only to the minimum node for its key, so a key shared by n rows yields O(n) edges, not O(n^2).
    """
    # Cast keys to strings and pad them to the same number of columns so they share one shuffle.
    part_cols = [f"part_{position}" for position in range(max(map(len, keys)))]
    padded_keys = [
        (
            index,
            *(col(name).cast("string") for name in key),
            *[""] * (len(part_cols) - len(key)),
        )
        for index, key in enumerate(keys)
    ]
    join_key = ["key_index", *part_cols]
    node_keys = rows.select(
        col(node).alias("source"), stack(padded_keys, *join_key)
    ).dropna(subset=part_cols)
    node_bounds = node_keys.groupBy(*join_key).agg(
        F.min("source").alias("target"), F.max("source").alias("last")
    )
    targets = node_bounds.filter("target < last").drop("last")
    return (
        join_lookup(node_keys, targets, join_key, "inner")
        .filter("source != target")
        .select("source", "target")
    )


def connected_components(edges: DataFrame, edge_count: int | None = None) -> DataFrame:
    """Return each ``node`` in ``edges`` with a ``component`` label that uniquely identifies its connected component.

    Each iteration partitions the edges by node and contracts each task's subgraph to local roots. A node assigned
    different roots by different tasks adds edges between those roots, forming the next, smaller graph.
    A graph known to fit in one chunk, from ``edge_count`` or the previous iteration, is finished in a single task.
    """
    levels = []
    while True:
        symmetric_edges = edges.select(
            expr("stack(2, source, target, target, source) as (source, target)")
        )
        if edge_count is not None and 2 * edge_count <= LINKS_PER_CHUNK:
            partitioned = symmetric_edges.coalesce(1)
        else:
            # Unlike a plain repartition, rebalancing splits the skewed partition of a high-degree node.
            # Sorting ensures that a retried task produces the same chunks and therefore the same roots.
            partitioned = (
                symmetric_edges.distinct()
                .hint("rebalance", "source")
                .sortWithinPartitions("source", "target")
            )
        roots = partitioned.mapInArrow(
            _make_partition_contractor(len(levels)), "node long, root long"
        )
        # A node has at most one root per chunk, regardless of its degree.
        nodes = roots.groupBy("node").agg(
            sort_array(collect_set("root")).alias("roots")
        )
        nodes, edge_count = materialize_with_total(nodes, F.sum(size("roots") - 1))
        levels.append(nodes.select("node", col("roots")[0].alias("component")))
        if not edge_count:
            break
        edges = nodes.select(
            col("roots")[0].alias("source"), explode("roots").alias("target")
        )
        edges = edges.filter("source != target")

    labels = levels.pop()
    for level in reversed(levels):
        merged = join_lookup(
            level, labels.toDF("component", "merged"), ["component"], stored=True
        )
        labels = materialize(
            merged.select("node", coalesce("merged", "component").alias("component"))
        )
    return labels


def _make_partition_contractor(seed: int) -> Callable[[Iterator], Iterator]:
    """Return a ``mapInArrow`` function that maps each node in a partition's edges to a local root.

    The functions are nested so they are serialized by value and executors do not need this package installed.
    """
    chunk_size = LINKS_PER_CHUNK

    def find_local_roots(batches: list):
        import numpy as np
        import pyarrow as pa

        endpoints = np.concatenate(
            [batch.column(side).to_numpy() for side in (0, 1) for batch in batches]
        )
        # Hashing randomizes root selection, so long chains of increasing IDs contract as fast as any other.
        hashes = (endpoints.view(np.uint64) + np.uint64(seed)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        _, first_indexes, inverse_indexes = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes, (left, right) = endpoints[first_indexes], inverse_indexes.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "root": nodes[root]})

    def contract_partition(batches: Iterator) -> Iterator:
        chunk, row_count = [], 0
        for batch in batches:
            chunk.append(batch)
            row_count += batch.num_rows
            if row_count >= chunk_size:
                yield find_local_roots(chunk)
                chunk, row_count = [], 0
        if row_count:
            yield find_local_roots(chunk)

    return contract_partition


def resolve_roots(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add ``root`` and ``depth`` to (``node``, ``parent``) edges. Expects one row per node within ``scope``.

    The root is the first ancestor with no row of its own. Both columns are null if the chain leads to a cycle.
    Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    chains = edges.withColumns(
        {"root": col("parent"), "depth": lit(1).cast("long"), "ended": lit(False)}
    )
    unresolved_count_expr = count_if(~col("ended"))
    chains, unresolved_count = materialize_with_total(chains, unresolved_count_expr)
    while unresolved_count:
        ancestors = chains.selectExpr(
            *scope,
            "node as root",
            "root as next_root",
            "depth as more",
            "ended as next_ended",
        )
        extended_chains = join_lookup(
            chains, ancestors, [*scope, "root"], stored=True
        ).selectExpr(
            *edges.columns,
            "nvl(next_root, root) as root",
            "depth + nvl(more, 0) as depth",
            "nvl(next_ended, true) as ended",
        )
        previous_unresolved_count = unresolved_count
        chains, unresolved_count = materialize_with_total(
            extended_chains, unresolved_count_expr
        )
        # Each iteration resolves at least the shortest remaining acyclic chain, so no progress means only cycles remain.
        if unresolved_count == previous_unresolved_count:
            break
    return chains.selectExpr(
        *edges.columns,
        "if(ended, root, null) as root",
        "if(ended, int(depth), null) as depth",
    )
