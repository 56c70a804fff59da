"""Edge tables to simple graphs, degrees and the per-graph profiles built on them.

An edge table has ``graph_id, src, dst``; direction means nothing. The simple
graph keeps one row ``(graph_id, u, v)`` with ``u < v`` per unordered pair joined
by at least one row, dropping self-loops and rows with a null endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.frequency import top_k_by

GRAPH = "graph_id"


def check_positive(**values):
    for name, value in values.items():
        if value is None or int(value) < 1:
            raise ValueError(f"{name} must be at least 1, got {value!r}")


def per_graph(graphs: DataFrame, values: DataFrame, zeros: dict) -> DataFrame:
    """One row per graph of ``graphs``; graphs missing from ``values`` get ``zeros``."""
    out = graphs.select(GRAPH).join(values, GRAPH, "left")
    return out.fillna(zeros) if zeros else out


def simple_graph(edges: DataFrame, by=(GRAPH,)) -> DataFrame:
    """Undirected, deduplicated edges without self-loops or null endpoints."""
    by = list(by)
    return (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(*by, F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .distinct()
    )


def edge_count(edges: DataFrame, graphs: DataFrame) -> DataFrame:
    """Raw edge rows per graph with both endpoints set: repeats, reversals and loops count."""
    counts = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy(GRAPH)
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )
    return per_graph(graphs, counts, {"n_edges": 0})


def incidences(simple: DataFrame, by=(GRAPH,)) -> DataFrame:
    """Both directions of every simple edge as ``(vertex, neighbour)``."""
    by = list(by)
    return simple.select(*by, F.col("u").alias("vertex"), F.col("v").alias("neighbour")).unionByName(
        simple.select(*by, F.col("v").alias("vertex"), F.col("u").alias("neighbour"))
    )


def vertex_degrees(simple: DataFrame, by=(GRAPH,)) -> DataFrame:
    """Distinct neighbours per vertex of the simple graph (partial aggregation absorbs hubs)."""
    by = list(by)
    return incidences(simple, by).groupBy(*by, "vertex").agg(F.count(F.lit(1)).alias("degree"))


def degree_distribution(degrees: DataFrame, by=(GRAPH,)) -> DataFrame:
    """How many vertices have each degree."""
    by = list(by)
    return degrees.groupBy(*by, "degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def top_degree_vertices(degrees: DataFrame, k: int, by=(GRAPH,)) -> DataFrame:
    """Vertices whose degree reaches the K-th largest of their graph, ties included.

    Distinct degrees are ranked, never a whole graph's vertices.
    """
    check_positive(K=k)
    return top_k_by(degrees, "degree", k, by).select(*by, "vertex", "degree", "rank")


def edge_quality_profile(edges: DataFrame, graphs: DataFrame) -> DataFrame:
    """Nulls, self-loops, repeats, both-way listings and simple edges per graph."""
    both = F.col("src").isNotNull() & F.col("dst").isNotNull()
    raw = edges.groupBy(GRAPH).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~both, 1)).alias("n_null"),
        F.count(F.when(both & (F.col("src") == F.col("dst")), 1)).alias("n_self_loops"),
        F.count(F.when(both, 1)).alias("_n_set"),
    )
    ordered = edges.where(both).select(GRAPH, "src", "dst").distinct()
    n_distinct = ordered.groupBy(GRAPH).agg(F.count(F.lit(1)).alias("_n_distinct"))
    pairs = (
        ordered.where(F.col("src") != F.col("dst"))
        .groupBy(GRAPH, F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .agg(F.count(F.lit(1)).alias("_directions"))
        .groupBy(GRAPH)
        .agg(
            F.count(F.lit(1)).alias("n_simple"),
            F.sum(F.when(F.col("_directions") == 2, 2).otherwise(0)).cast("bigint").alias("n_both_ways"),
        )
    )
    profile = (
        raw.join(n_distinct, GRAPH, "left")
        .join(pairs, GRAPH, "left")
        .select(
            GRAPH,
            "n_rows",
            "n_null",
            "n_self_loops",
            (F.col("_n_set") - F.coalesce(F.col("_n_distinct"), F.lit(0))).alias("n_repeated"),
            F.coalesce(F.col("n_both_ways"), F.lit(0)).cast("bigint").alias("n_both_ways"),
            F.coalesce(F.col("n_simple"), F.lit(0)).cast("bigint").alias("n_simple"),
        )
    )
    zeros = {c: 0 for c in ("n_rows", "n_null", "n_self_loops", "n_repeated", "n_both_ways", "n_simple")}
    return per_graph(graphs, profile, zeros)


def graph_stats(edges: DataFrame, graphs: DataFrame, simple: DataFrame | None = None) -> DataFrame:
    """Raw rows, simple edges, vertices and maximum degree per graph, with its name.

    ``simple`` is the simple graph of ``edges``, if it is known already.
    """
    simple = simple_graph(edges) if simple is None else simple
    n_simple = simple.groupBy(GRAPH).agg(F.count(F.lit(1)).alias("n_simple"))
    degree_stats = vertex_degrees(simple).groupBy(GRAPH).agg(
        F.count(F.lit(1)).alias("n_vertices"), F.max("degree").alias("max_degree")
    )
    stats = (
        edge_count(edges, graphs)
        .join(n_simple, GRAPH, "left")
        .join(degree_stats, GRAPH, "left")
        .fillna({"n_simple": 0, "n_vertices": 0, "max_degree": 0})
    )
    return graphs.select(GRAPH, "name").join(stats, GRAPH, "left").select(
        GRAPH, "name", "n_edges", "n_simple", "n_vertices", "max_degree"
    )
