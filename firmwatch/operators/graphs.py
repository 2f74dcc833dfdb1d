"""Graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is materialized to scratch storage, which truncates the lineage and limits the cost
of a lost executor to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from firmwatch.operators.skew import allow_skew_split
from firmwatch.storage.scratch import materialize


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, shared_col: str
) -> DataFrame:
    """Build edges (``high``, ``low``) that connect all nodes with the same ``shared_col`` value.

    Each node is linked only to the minimum node, so a value with n nodes gives n - 1 edges.
    """
    pairs = df.select(node_col, shared_col).dropna().distinct()
    min_nodes = pairs.groupBy(shared_col).agg(F.min(node_col).alias("low"))
    edges = pairs.join(allow_skew_split(min_nodes), shared_col).select(
        col(node_col).alias("high"), "low"
    )
    return edges.filter("high != low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the minimum node of its neighbourhood."""
    min_neighbours = edges.groupBy(expr("high AS node")).agg(expr("min(low) AS least"))
    joined = edges.join(allow_skew_split(min_neighbours), expr("low = node"), "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(expr("min(low) AS least"))
    joined = edges.join(allow_skew_split(min_neighbours), "high")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node, given edges with ``high`` > ``low``.

    The minimum nodes themselves have no row. This is the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). A step can only lower an edge's
    endpoints, so the algorithm has converged once the edge count and endpoint sum stop changing.
    """
    edges = materialize(edges, "edges")
    previous_checksum = None
    while True:
        checksum = edges.selectExpr(
            "count(*)", "sum(CAST(high AS DECIMAL(38)) + low)"
        ).first()
        if checksum == previous_checksum:
            return edges.selectExpr("high AS node", "low AS component")
        edges = materialize(_small_star(_large_star(edges)), "edges")
        previous_checksum = checksum


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Given one ``successor`` per ``node``, add its chain's ``final`` node and the ``hops`` to it.

    Both are null if the chain leads into a cycle. Pointer jumping doubles the distance covered in
    each iteration. While any unresolved path has a terminal node, an iteration resolves at least
    one, so an iteration that resolves none leaves only cycles.
    """
    initial = successors.selectExpr(
        "*", "successor AS ahead", "1L AS hops", "false AS finished"
    )
    paths = materialize(initial, "walks")
    previous_pending = None
    while (pending := paths.filter("NOT finished").count()) not in (
        0,
        previous_pending,
    ):
        next_hops = paths.selectExpr(
            "node AS ahead", "struct(ahead, hops, finished) AS onward"
        )
        extended = (
            paths.filter("NOT finished")
            .join(next_hops, "ahead", "left")
            .selectExpr(
                "node",
                "successor",
                "coalesce(onward.ahead, ahead) AS ahead",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.finished, true) AS finished",
            )
        )
        paths = materialize(paths.filter("finished").unionByName(extended), "walks")
        previous_pending = pending
    result_exprs = (
        "IF(finished, ahead, NULL) AS final",
        "IF(finished, hops, NULL) AS hops",
    )
    return paths.selectExpr("node", "successor", *result_exprs)
