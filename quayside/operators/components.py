"""Connected components by iterative graph contraction."""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.workspace import materialize

EDGES_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (``node``, ``component``) for every node connected to another node by an edge (``a``, ``b``).

    Node IDs are strings or longs, and each component is labelled with one of its node IDs. Each iteration merges
    every node into its minimum-rank neighbour. This shrinks even a path graph by a constant factor, so the number
    of iterations is logarithmic. Once at most ``edges_per_task`` edges remain, a single task runs union-find on them.
    """
    merge_maps = []
    edges = _deduplicate_edges(edges)
    while edges.count() > edges_per_task:
        merged = materialize(_get_merge_targets(edges, len(merge_maps)), "merged-nodes")
        merge_maps.append(merged)
        for node_col, other_col in (("a", "b"), ("b", "a")):
            edges = edges.join(merged.toDF(node_col, "target"), node_col).selectExpr(
                f"target AS {node_col}", other_col
            )
        edges = _deduplicate_edges(edges)

    components = _run_union_find(edges)
    for merged in reversed(merge_maps):
        roots = materialize(components, "components").toDF("target", "component")
        components = merged.join(roots, "target", "left").selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, then materialize the result to truncate lineage between iterations."""
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _get_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to its ``target``, the minimum-rank node among itself and its neighbours.

    The first iteration ranks by node ID, which collapses a star centred on its lowest ID in one step. Later
    iterations each rank by a differently salted hash, so no ordering of IDs can slow convergence.
    """

    def rank_expr(node: str) -> str:
        return f"named_struct('rank', {f'xxhash64({iteration}, {node})' if iteration else '0L'}, 'name', {node})"

    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"least({rank_expr('a')}, {rank_expr('b')}) AS first",
        )
        .groupBy("node")
        .agg(F.expr("min(first).name AS target"))
    )


def _run_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[Hashable, Hashable] = {}

        def find_root(node: Hashable) -> Hashable:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parents[find_root(a)] = find_root(b)
        nodes = list(parents)
        if nodes:
            yield pa.record_batch(
                {"node": nodes, "component": [find_root(node) for node in nodes]}
            )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        union_find, f"node {node_type}, component {node_type}"
    )
