"""Group near duplicates into connected components, each labelled with its smallest id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import Batches, map_batches
from clickloom.operators.graphs import contract_graph, resolve_final_labels
from clickloom.sinks.scratch import Scratch

LINKS_PER_TASK = 2**20


class UnionFind:
    """Union-find over `range(size)`, which reduces any number of edges to fewer than `size`."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair `(left[i], right[i])`."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def find_connected_components(
    nodes: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add `component_id` to distinct nodes `(node, first_id)`: the smallest id reachable through the edges `(a, b)`.

    The graph is contracted with joins until at most `LINKS_PER_TASK` edges remain. Union-find resolves the rest in a
    single task, which avoids a long tail of nearly empty iterations.
    """
    remaining_edges, label_mappings = contract_graph(links, scratch, LINKS_PER_TASK)
    roots = map_batches(
        remaining_edges.coalesce(1), _find_partition_roots, "node long, name long"
    )
    labelled_nodes = scratch.save(
        nodes.join(resolve_final_labels([*label_mappings, roots]), "node", "left")
    )
    connected_nodes = labelled_nodes.filter("name IS NOT NULL")
    component_ids = scratch.save(
        connected_nodes.groupBy("name").agg(F.min("first_id").alias("component_id"))
    )
    isolated_nodes = labelled_nodes.filter("name IS NULL").withColumn(
        "component_id", F.col("first_id")
    )
    return (
        connected_nodes.join(component_ids, "name")
        .unionByName(isolated_nodes)
        .drop("name")
    )


def _find_partition_roots(batches: Batches) -> Batches:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edge_arrays:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        union_find = UnionFind(len(nodes))
        union_find.link(node_indices[::2], node_indices[1::2])
        yield pa.record_batch({"node": nodes, "name": nodes[union_find.roots]})
