"""Connected components by randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from rowtide.operators.joins import salted_join
from rowtide.store.scratch import materialize_with_max_count, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node in the undirected edges (a, b). A component's ID is one of its nodes.

    Each iteration assigns every node a leader: the node with the lowest hash among itself and its neighbours. This
    shrinks any graph by a constant factor, so even a long chain converges in a logarithmic number of iterations.
    Each iteration is materialized to truncate lineage and let the job survive executor loss.
    """
    iterations = []
    for seed in count():
        leaders, max_degree = materialize_with_max_count(_assign_leaders(edges, seed))
        # Only a leader's neighbours and the leader itself can be assigned to it.
        iterations.append((leaders.drop("count"), max_degree + 1))
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, leaders, max_degree), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
    components, _ = iterations.pop()
    for leaders, max_group_size in reversed(iterations):
        final_labels = components.toDF("component", "final")
        components = salted_join(
            leaders, final_labels, ["component"], ["node"], busiest=max_group_size
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node with its leader for this iteration (`component`) and its degree (`count`)."""

    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("lot"), col(node_col).alias("node")
        )

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    leader = least(F.min(sort_key("neighbour")), sort_key("node"))["node"]
    return adjacency.groupBy("node").agg(
        leader.alias("component"), F.count("*").alias("count")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame, max_degree: int) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for end, other_end in (("a", "b"), ("b", "a")):
        lookup = leaders.toDF(end, f"leader_{end}", "count")
        edges = salted_join(
            edges,
            lookup.drop("count"),
            [end],
            [other_end],
            "inner",
            counts=lookup,
            busiest=max_degree,
        )
    cross_edges = edges.filter("leader_a != leader_b")
    return cross_edges.selectExpr(
        "LEAST(leader_a, leader_b) AS a", "GREATEST(leader_a, leader_b) AS b"
    ).distinct()
