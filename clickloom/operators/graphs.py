"""Graph algorithms implemented as iterative joins that converge in a logarithmic number of iterations.

Each iteration is checkpointed to a scratch table, so plans stay short and a lost executor costs one iteration. The
joins read those tables directly, which lets adaptive query execution split the skewed partition of a high-degree node.
"""

from pyspark.sql import DataFrame

from clickloom.functions.expressions import to_aliased_columns
from clickloom.operators.conform import union_all
from clickloom.sinks.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` with its connected `component`, given undirected edges `(a, b)`."""
    with Scratch(edges.sparkSession) as scratch:
        _, label_mappings = contract_graph(edges, scratch)
        return materialize(
            resolve_final_labels(label_mappings).selectExpr("node", "name AS component")
        )


def contract_graph(
    input_edges: DataFrame, scratch: Scratch, max_edges: int = 0
) -> tuple[DataFrame, list[DataFrame]]:
    """Contract the graph to at most `max_edges` edges; return those and each iteration's `(node, name)` label mapping.

    This is randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis"):
    each node takes the label of its neighbour with the lowest hash, which merges nodes and shrinks the graph by a
    constant fraction per iteration, for long chains and large stars alike.
    """
    edges = scratch.save(_distinct_edges(input_edges))
    label_mappings = []
    while not label_mappings or edges.count() > max_edges:
        # Use each seed twice: a star's centre takes the lowest-hash label, then the whole star collapses onto it.
        labels = scratch.save(
            _min_hash_neighbours(edges, seed=len(label_mappings) // 2)
        )
        label_mappings.append(labels)
        edges = scratch.save(
            _distinct_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels).filter(
                    "a != b"
                )
            )
        )
    return edges, label_mappings


def resolve_final_labels(label_mappings: list[DataFrame]) -> DataFrame:
    """Compose the label mappings, returning every `node` of the first with its final label in `name`."""
    *earlier_mappings, final_labels = label_mappings
    for labels in reversed(earlier_mappings):
        final_labels = _relabel_nodes(labels, "name", final_labels)
    return final_labels


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve `(node, target)` pointers, one per node, to their terminal targets using pointer jumping.

    Returns `node`, the last `target`, the `hops` to it, and `ended`, which is false for nodes in or leading to a
    cycle. Each iteration doubles the jump distance and rewrites only the unresolved nodes.
    """
    with Scratch(pointers.sparkSession) as scratch:
        unresolved = scratch.save(
            pointers.selectExpr("node", "target", "1L AS hops", "false AS ended")
        )
        resolved = []
        # An acyclic chain resolves at least one node per iteration, so once none is resolved, only cycles remain.
        while not resolved or not resolved[-1].isEmpty():
            next_pointers = union_all([unresolved, *resolved]).toDF(
                "target", "next_target", "next_hops", "next_ended"
            )
            updated_pointers = scratch.save(
                unresolved.join(next_pointers, "target", "left").selectExpr(
                    "node",
                    "coalesce(next_target, target) AS target",
                    "hops + coalesce(next_hops, 0) AS hops",
                    "coalesce(next_ended, true) AS ended",
                )
            )
            resolved.append(updated_pointers.filter("ended"))
            unresolved = updated_pointers.filter("NOT ended")
        return materialize(union_all([unresolved, *resolved]))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS candidate"
        )
        .groupBy("node")
        .agg(
            *to_aliased_columns(name=f"min_by(candidate, xxhash64({seed}, candidate))")
        )
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their new labels, leaving unmapped nodes unchanged."""
    return df.join(
        labels.selectExpr(f"node AS {column}", "name AS new_name"), column, "left"
    ).selectExpr(
        f"* EXCEPT ({column}, new_name)", f"coalesce(new_name, {column}) AS {column}"
    )
