"""Find connected components by running union-find in each task, then merging the forests."""

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetvitals.llm.batches import Batches, map_batches
from fleetvitals.operators.graph import connected_components

# A task flushes its forest and starts a new one once it reaches this many nodes.
MAX_FOREST_NODES = 500_000


class DisjointSets:
    """Union-find with path halving. The root of each set is its smallest member."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of the set containing ``node``."""
        while (parent := self.parents.get(node)) is not None:
            grandparent = self.parents.get(parent, parent)
            self.parents[node] = grandparent
            node = grandparent
        return node

    def union(self, node: int, other: int) -> None:
        """Merge the sets containing the two nodes."""
        low, high = sorted((self.find(node), self.find(other)))
        if low != high:
            self.parents[high] = low


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for a two-column edge list of long ids.

    ``component`` is the smallest id in the node's component; that id has no row of its own. No
    task needs to hold an entire component.
    """
    return connected_components(
        map_batches(edges_df, _build_forests, "node long, root long")
    )


def _build_forests(batches: Batches) -> Batches:
    forest = DisjointSets()
    for batch in batches:
        for src, dst in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            forest.union(src, dst)
        if len(forest.parents) >= MAX_FOREST_NODES:
            yield _forest_to_edges(forest)
            forest = DisjointSets()
    yield _forest_to_edges(forest)


def _forest_to_edges(forest: DisjointSets) -> pa.RecordBatch:
    nodes = list(forest.parents)
    roots = [forest.find(node) for node in nodes]
    return pa.record_batch(
        {"node": pa.array(nodes, "int64"), "root": pa.array(roots, "int64")}
    )
