"""Connected components using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from firmwatch.llm.execution import ship_package
from firmwatch.operators.skew import allow_skew_split
from firmwatch.storage.scratch import materialize


def _link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its tree."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(map(find, edge))
            if min_root != max_root:
                parents[max_root] = min_root
    if parents:
        nodes = list(parents)
        yield pa.record_batch({"node": nodes, "root": [find(node) for node in nodes]})


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a parent."""
    endpoints = forest.selectExpr(
        "stack(2, node, false, root, true) AS (node, is_root)"
    )
    is_unresolved = expr("count(*) > 1 AND NOT every(is_root) AS loose")
    return endpoints.groupBy("node").agg(is_unresolved).filter("loose").count() == 0


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two long columns. Roots get no row of their own. Adaptive query execution
    bounds the number of edges per task, even for one huge component. Between iterations, each edge
    is redirected to its root's root. Every iteration is materialized, so losing an executor only
    requires recomputing one.
    """
    ship_package()
    edges = edges.toDF("node", "root")
    while True:
        rebalanced = edges.hint("rebalance", "node")
        forest = materialize(
            rebalanced.mapInArrow(_link_to_roots, "node long, root long"), "forest"
        )
        if _has_converged(forest):
            return forest
        next_roots = forest.groupBy(col("node").alias("via")).agg(
            F.min("root").alias("further")
        )
        joined = forest.join(allow_skew_split(next_roots), expr("root = via"), "left")
        edges = joined.selectExpr("node", "coalesce(further, root) AS root")
