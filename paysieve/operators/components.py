"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, every node gets a pseudorandom rank and merges into its lowest-ranked neighbour. The
graph shrinks by a constant factor on average regardless of its shape, so even a long chain needs
only a logarithmic number of iterations. In this implementation each task also runs union-find on
its local edges, which eliminates most of those iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.salting import Salting, salted_join
from paysieve.session import materialize

# Approximate number of edges that a task holds in memory at a time.
EDGES_PER_BLOCK = 500_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` with a ``component``, the id of a representative node.

    ``edges`` must have exactly two columns of type long.
    """
    edges = _deduplicate_edges(edges.toDF("node", "other"))
    leader_mappings = []
    # Coalesce into full blocks to maximize local merging. A single block is resolved completely.
    while (num_blocks := math.ceil(edges.count() / edges_per_block)) > 1:
        leader_mappings.append(
            _choose_leaders(
                edges.coalesce(num_blocks), len(leader_mappings), edges_per_block
            )
        )
        edges = _contract_edges(edges, leader_mappings[-1])
    leader_mappings.append(
        _choose_leaders(edges.coalesce(1), len(leader_mappings), edges_per_block)
    )

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        resolved = salted_join(
            mapping, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = resolved.select("node", F.coalesce("final", "leader").alias("leader"))
    return labels.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return materialize(edges.select(*endpoints).distinct())


def _choose_leaders(edges: DataFrame, seed: int, edges_per_block: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable within any single block of edges."""

    def hash_rank(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            block = [first_batch]
            edge_count = len(first_batch)
            while (
                edge_count < edges_per_block
                and (next_batch := next(batches, None)) is not None
            ):
                block = [*block, next_batch]
                edge_count = edge_count + len(next_batch)
            src, dst, src_rank, dst_rank = map(
                np.asarray, pa.Table.from_batches(block).columns
            )
            ranked_nodes = np.stack(
                [np.r_[src_rank, dst_rank], np.r_[src, dst]], axis=1
            )
            # Index nodes by ascending rank, so the lowest index in a component is its leader.
            unique_nodes, node_indices = np.unique(
                ranked_nodes, axis=0, return_inverse=True
            )
            endpoints = node_indices.reshape(2, -1)
            parent = np.arange(len(unique_nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield pa.record_batch(
                {"node": unique_nodes[:, 1], "leader": unique_nodes[parent, 1]}
            )

    local_leaders = edges.select(
        "node", "other", hash_rank("node"), hash_rank("other")
    ).mapInArrow(find_local_leaders, "node long, leader long")
    min_rank_leader = F.min_by("leader", hash_rank("leader"))
    return materialize(
        local_leaders.groupBy("node").agg(min_rank_leader.alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders; drop self-loops and duplicates."""
    salting = Salting(
        edges.select(F.explode(F.array("node", "other")).alias("node")), ["node"]
    )
    partly_mapped = salting.join(salting.deal(edges), leaders).select(
        F.col("other").alias("node"),
        F.col("node").alias("origin"),
        F.col("leader").alias("other"),
    )
    fully_mapped = salting.join(salting.deal(partly_mapped), leaders).select(
        F.col("leader").alias("node"), "other"
    )
    return _deduplicate_edges(fully_mapped.filter(F.col("node") != F.col("other")))
