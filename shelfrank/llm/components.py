"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import skew_safe_join
from shelfrank.sources.scratch import RollingMaterializer, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node in ``edges``, given as ``(high, low)`` with ``high > low``.

    The root is the smallest node in the component. Each step is a per-node min aggregation and a join,
    so adjacency lists are never collected and the edge count never grows. Iterates until every
    component is a star, which in practice takes about log(diameter) iterations.
    """
    checkpoint = RollingMaterializer()
    edges = checkpoint(edges.select("high", "low").distinct())
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        min_neighbours, metrics = materialize_with_metrics(
            symmetric_edges.groupBy("node").agg(
                F.expr("least(node, min(other)) AS root"), F.expr("count(*) AS degree")
            ),
            nodes="count(*)",
            unsettled="count_if(root < node AND degree > 1)",
        )
        if not metrics["unsettled"]:
            return min_neighbours.select("node", "root")
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        roots = min_neighbours.selectExpr("node AS low", "root")
        large_star = skew_safe_join(
            edges, roots, "low", table_rows=metrics["nodes"]
        ).selectExpr("high", "root AS low")
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        roots = large_star.groupBy("high").agg(F.expr("min(low) AS root"))
        small_star = skew_safe_join(
            large_star, roots, "high", table_rows=metrics["nodes"]
        )
        edges = checkpoint(
            small_star.selectExpr(
                "if(low = root, high, low) AS high", "root AS low"
            ).distinct()
        )
