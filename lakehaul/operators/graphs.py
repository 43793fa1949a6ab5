"""Iterative graph operators. The number of iterations is logarithmic in the chain length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, struct

from lakehaul.operators.joins import join_lookup_table
from lakehaul.storage import materialize, observe


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``node -> target`` edges, at most one per node, to the end of each chain.

    Returns ``node``, the final ``target`` and the number of ``hops``. The last two are null for a
    node on a cycle or leading into one. Pointer jumping doubles the distance covered on every
    iteration, so if an iteration resolves no new chain, all remaining chains lead into cycles.
    """
    chains = edges.select(
        "node", "target", lit(1).cast("bigint").alias("hops"), lit(False).alias("ended")
    )
    prev_resolved_count = 0
    while True:
        successors = chains.select(
            col("node").alias("target"),
            struct("target", "hops", "ended").alias("onward"),
        )
        next_chains = join_lookup_table(chains, successors, ["target"], "left").select(
            "node",
            coalesce("onward.target", "target").alias("target"),
            expr("hops + coalesce(onward.hops, 0)").alias("hops"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
        next_chains, metrics = observe(
            next_chains, nodes=count("*"), ended=count_if("ended")
        )
        chains = materialize(next_chains)
        if metrics.get["ended"] in (prev_resolved_count, metrics.get["nodes"]):
            break
        prev_resolved_count = metrics.get["ended"]
    return chains.selectExpr(
        "node", "if(ended, target, NULL) AS target", "if(ended, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``node, other`` edges with its smallest reachable node.

    Returns ``node`` and ``component``; the smallest node of a component has no row. This is the
    alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), implemented with aggregations and joins so that adjacency lists are never collected.
    """
    edges = materialize(_orient_edges(edges).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its minimum neighbour, if that is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "other")
    joined = join_lookup_table(edges, min_neighbours, ["other"], "left")
    return joined.select("node", coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    rewired_edges = join_lookup_table(
        edges, _find_min_neighbours(edges), ["node"]
    ).selectExpr("if(other = least, node, other) AS node", "least AS other")
    return rewired_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_upper)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_upper) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
