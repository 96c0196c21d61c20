"""Connected components using union-find within partitions, and hooking and pointer jumping across partitions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.tables import Store
from comptoir.operators.joins import lookup_join

NODES_PER_TASK = 500_000
_FOREST_SCHEMA = pa.schema([("node", pa.int64()), ("root", pa.int64())])


class UnionFind:
    """Disjoint sets of integers, each rooted at its smallest member."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of the node's set, using path halving."""
        while node in self.parents:
            parent = self.parents[node]
            self.parents[node] = grandparent = self.parents.get(parent, parent)
            node = grandparent
        return node

    def union(self, left: int, right: int) -> None:
        left, right = self.find(left), self.find(right)
        if left != right:
            self.parents[max(left, right)] = min(left, right)

    def as_batch(self) -> pa.RecordBatch:
        """Return a record batch that maps each non-root ``node`` to its ``root``."""
        nodes = list(self.parents)
        return pa.record_batch(
            [nodes, [self.find(node) for node in nodes]], schema=_FOREST_SCHEMA
        )


def connected_components(
    edges: DataFrame, store: Store, nodes_per_task: int = NODES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` is a materialised table of two integer columns. Each task reduces its partition to a forest.
    Trees that share a node are then hooked together and halved in depth until all are flat and disjoint.
    """

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        union_find = UnionFind()
        for batch in batches:
            for src, dst in zip(*batch.to_pydict().values()):
                union_find.union(src, dst)
                if len(union_find.parents) >= nodes_per_task:
                    yield union_find.as_batch()
                    union_find = UnionFind()
        yield union_find.as_batch()

    while True:
        num_partitions = max(math.ceil(edges.count() / nodes_per_task), 1)
        forests = store(
            edges.coalesce(num_partitions).mapInArrow(
                build_forests, "node long, root long"
            )
        )
        if _are_disjoint(forests):
            return forests
        edges = store(_hook_and_jump(forests, store))


def _are_disjoint(forests: DataFrame) -> bool:
    """Return whether every child node appears exactly once as a child and never as a root."""
    node_roles = forests.select(
        F.posexplode(F.array("root", "node")).alias("is_below", "node")
    )
    node_counts = node_roles.groupBy("node").agg(
        F.max("is_below").alias("is_below"), F.count("*").alias("times")
    )
    return (
        node_counts.filter((F.col("is_below") == 1) & (F.col("times") > 1)).count() == 0
    )


def _hook_and_jump(forests: DataFrame, store: Store) -> DataFrame:
    """Link each node and all its roots to its minimum root, or to that root's own minimum root if it has one."""
    min_roots = store(forests.groupBy("node").agg(F.min("root").alias("parent")))
    hooked = forests.join(min_roots, "node").select(
        F.explode(F.array("node", "root")).alias("node"), "parent"
    )
    grandparents = min_roots.toDF("parent", "grandparent")
    joined = lookup_join(
        hooked.filter(F.col("node") != F.col("parent")),
        "parent",
        grandparents,
        like=min_roots,
    )
    return joined.select(
        "node", F.coalesce("grandparent", "parent").alias("root")
    ).distinct()
