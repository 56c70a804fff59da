"""Graph jobs over a folder of stored tables (``edges``, ``graphs``, ``hash_params``).

Each function reads what it needs from ``folder`` and returns the result
DataFrame without running it. SQL statements of the results are in
:mod:`trisketch.plans.graph_sql`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators import buckets, cohesion, coloring, components, distances, graph, suggestions, triangles
from trisketch.plans import defaults as d
from trisketch.sources.tables import load_table


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "edges").select("graph_id", "src", "dst")


def _graphs(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "graphs")


def _params(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "hash_params")


def simple_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Undirected, deduplicated edges of each graph, self-loops and null endpoints dropped."""
    return graph.simple_graph(_edges(spark, folder))


def edge_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw edge rows per graph before any cleaning."""
    return graph.edge_count(_edges(spark, folder), _graphs(spark, folder))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Degree of every vertex of each simple graph."""
    return graph.vertex_degrees(graph.simple_graph(_edges(spark, folder)))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices per degree value: the skew profile of each graph."""
    return graph.degree_distribution(graph.vertex_degrees(graph.simple_graph(_edges(spark, folder))))


def top_degree_vertices(spark: SparkSession, folder: str, k: int = d.TOP_DEGREES) -> DataFrame:
    """The K highest-degree vertices of each graph, ties included."""
    return graph.top_degree_vertices(graph.vertex_degrees(graph.simple_graph(_edges(spark, folder))), k)


def graph_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, simple edges, vertices and maximum degree per graph."""
    return graph.graph_stats(_edges(spark, folder), _graphs(spark, folder))


def edge_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, self-loops, repeats and both-way listings of each graph's raw rows."""
    return graph.edge_quality_profile(_edges(spark, folder), _graphs(spark, folder))


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact triangles per graph."""
    return triangles.triangle_count(_edges(spark, folder), _graphs(spark, folder))


def hub_triangle_share(spark: SparkSession, folder: str, k: int = d.TOP_DEGREES) -> DataFrame:
    """Share of each graph's triangles that touch its K vertices of highest degree."""
    return triangles.hub_triangle_share(_edges(spark, folder), _graphs(spark, folder), k)


def component_report(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices, edges and triangles of every connected piece of each graph."""
    return components.component_report(_edges(spark, folder))


def triangle_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every triangle once as x < y < z."""
    return triangles.triangle_list(_edges(spark, folder))


def vertex_triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through each vertex."""
    return triangles.vertex_triangle_counts(_edges(spark, folder))


def edge_triangle_support(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles containing each simple edge."""
    return triangles.edge_triangle_support(_edges(spark, folder))


def clustering_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Local clustering coefficient of every vertex of degree at least 2."""
    return triangles.clustering_coefficients(_edges(spark, folder))


def graph_transitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Global clustering per graph."""
    return triangles.graph_transitivity(_edges(spark, folder), _graphs(spark, folder))


def vertex_colors(spark: SparkSession, folder: str, colors: int = d.COLORS, row: int = d.HASH_ROW) -> DataFrame:
    """Colour of each vertex under one hash row."""
    return coloring.vertex_colors(_edges(spark, folder), _params(spark, folder), colors, row)


def monochrome_edges(spark: SparkSession, folder: str, colors: int = d.COLORS, row: int = d.HASH_ROW) -> DataFrame:
    """Simple edges whose endpoints share a colour."""
    return coloring.monochrome_edges(_edges(spark, folder), _params(spark, folder), colors, row)


def triangles_by_color(spark: SparkSession, folder: str, colors: int = d.COLORS, row: int = d.HASH_ROW) -> DataFrame:
    """Triangles inside each colour class."""
    return coloring.triangles_by_color(_edges(spark, folder), _params(spark, folder), colors, row)


def triangle_estimate_colors(spark: SparkSession, folder: str, colors: int = d.COLORS, row: int = d.HASH_ROW) -> DataFrame:
    """One colouring estimate per graph."""
    return coloring.triangle_estimate_colors(_edges(spark, folder), _graphs(spark, folder), _params(spark, folder), colors, row)


def color_estimate_runs(spark: SparkSession, folder: str, colors: int = d.COLORS, runs: int = d.RUNS) -> DataFrame:
    """The R colouring estimates per graph, one per hash row."""
    return coloring.color_estimate_runs(_edges(spark, folder), _graphs(spark, folder), _params(spark, folder), colors, runs)


def triangle_estimate_median(spark: SparkSession, folder: str, colors: int = d.COLORS, runs: int = d.RUNS) -> DataFrame:
    """Median of the R colouring estimates per graph."""
    return coloring.triangle_estimate_median(_edges(spark, folder), _graphs(spark, folder), _params(spark, folder), colors, runs)


def triangle_estimate_stability(spark: SparkSession, folder: str, color_counts=(2, 4, 8, 16), runs: int = d.RUNS) -> DataFrame:
    """Spread of the separate colouring estimates per graph and colour count, to choose how many runs to take."""
    edges = _edges(spark, folder)
    return coloring.estimate_stability(edges, _graphs(spark, folder), _params(spark, folder), color_counts, runs, triangles.stored_triangles(edges))


def color_class_sizes(spark: SparkSession, folder: str, colors: int = d.COLORS, runs: int = d.RUNS) -> DataFrame:
    """Vertices and one-colour edges per colour class, run and graph."""
    return coloring.color_class_sizes(_edges(spark, folder), _params(spark, folder), colors, runs)


def edge_buckets(spark: SparkSession, folder: str, colors: int = d.COLORS, seed: int = d.SEED) -> DataFrame:
    """Each simple edge's seeded bucket."""
    return buckets.edge_buckets(_edges(spark, folder), colors, seed)


def triangles_by_bucket(spark: SparkSession, folder: str, colors: int = d.COLORS, seed: int = d.SEED) -> DataFrame:
    """Triangles kept whole inside each bucket."""
    return buckets.triangles_by_bucket(_edges(spark, folder), colors, seed)


def triangle_estimate_buckets(spark: SparkSession, folder: str, colors: int = d.COLORS, seed: int = d.SEED) -> DataFrame:
    """The edge-bucket estimate per graph."""
    return buckets.triangle_estimate_buckets(_edges(spark, folder), _graphs(spark, folder), colors, seed)


def color_triple_edges(spark: SparkSession, folder: str, colors: int = d.EXACT_COLORS, row: int = d.HASH_ROW) -> DataFrame:
    """Each simple edge replicated under C sorted colour triples."""
    return coloring.color_triple_edges(_edges(spark, folder), _params(spark, folder), colors, row)


def triangles_by_color_triple(spark: SparkSession, folder: str, colors: int = d.EXACT_COLORS, row: int = d.HASH_ROW) -> DataFrame:
    """Triangles owned by each sorted colour triple."""
    return coloring.triangles_by_color_triple(_edges(spark, folder), _params(spark, folder), colors, row)


def triangle_count_colored(spark: SparkSession, folder: str, colors: int = d.EXACT_COLORS, row: int = d.HASH_ROW) -> DataFrame:
    """Exact triangles per graph, summed over colour triples."""
    return coloring.triangle_count_colored(_edges(spark, folder), _graphs(spark, folder), _params(spark, folder), colors, row)


def color_triple_load(spark: SparkSession, folder: str, colors: int = d.EXACT_COLORS, row: int = d.HASH_ROW) -> DataFrame:
    """Replicated edges per colour triple: the task sizes of the colour-triple count."""
    return coloring.color_triple_load(_edges(spark, folder), _params(spark, folder), colors, row)


METHODS = ("color", "bucket", "exact")


def triangle_report_from(edges: DataFrame, graphs: DataFrame, params: DataFrame, colors: int, runs: int, seed: int,
                         methods=METHODS) -> DataFrame:
    """Edge count with the colouring, bucket and exact triangle figures of each graph.

    With the exact count all triangles are found once and shared by every method;
    estimates alone share the stored orientation.
    """
    methods = list(methods)
    if not methods or any(m not in METHODS for m in methods):
        raise ValueError(f"methods must be a non-empty subset of {METHODS}")
    counts = graph.edge_count(edges, graphs)
    oriented = triangles.stored_triangles(edges) if "exact" in methods else triangles.stored_orientation(edges)
    parts = []
    if "color" in methods or "bucket" in methods:
        est = buckets.estimate_sweep(edges, graphs, params, [colors], runs, seed, oriented=oriented)
        if "color" in methods:
            parts.append(est.select("graph_id", F.lit("color").alias("method"), F.lit(runs).alias("runs"),
                                    F.col("color_estimate").alias("triangles")))
        if "bucket" in methods:
            parts.append(est.select("graph_id", F.lit("bucket").alias("method"), F.lit(1).alias("runs"),
                                    F.col("bucket_estimate").alias("triangles")))
    if "exact" in methods:
        est = triangles.triangle_count(edges, graphs, oriented=oriented)
        parts.append(est.select("graph_id", F.lit("exact").alias("method"), F.lit(1).alias("runs"), "triangles"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.join(counts, "graph_id").select(
        "graph_id", "method", "n_edges", F.lit(colors).cast("int").alias("colors"), F.col("runs").cast("int").alias("runs"),
        F.col("triangles").cast("bigint").alias("triangles"),
    )


def triangle_report(spark: SparkSession, folder: str, colors: int = d.COLORS, runs: int = d.RUNS, seed: int = d.SEED,
                    methods=METHODS) -> DataFrame:
    """The programs' result table for every graph and chosen method."""
    return triangle_report_from(_edges(spark, folder), _graphs(spark, folder), _params(spark, folder), colors, runs, seed, methods)


def accuracy_sweep_from(edges: DataFrame, graphs: DataFrame, params: DataFrame, color_counts, runs: int, seed: int) -> DataFrame:
    """Both estimators against the exact count for several colour counts."""
    color_counts = [int(c) for c in color_counts]
    if not color_counts:
        raise ValueError("at least one colour count is needed")
    oriented = triangles.stored_triangles(edges)
    exact = triangles.triangle_count(edges, graphs, oriented=oriented).withColumnRenamed("triangles", "exact")
    estimates = buckets.estimate_sweep(edges, graphs, params, color_counts, runs, seed, oriented=oriented)
    out = estimates.join(exact, "graph_id")

    def error(column):
        return F.when(F.col("exact") != 0, (F.col(column) - F.col("exact")).cast("double") / F.col("exact"))

    return out.select(
        "graph_id", "colors", "exact", "color_estimate", error("color_estimate").alias("color_error"),
        "bucket_estimate", error("bucket_estimate").alias("bucket_error"),
    )


def estimate_accuracy_sweep(spark: SparkSession, folder: str, color_counts=d.SWEEP_COLORS, runs: int = d.RUNS,
                            seed: int = d.SEED) -> DataFrame:
    """Colouring and bucket estimates beside the exact count for several colour counts."""
    return accuracy_sweep_from(_edges(spark, folder), _graphs(spark, folder), _params(spark, folder), color_counts, runs, seed)


def _as_one_graph(edges: DataFrame):
    spark = edges.sparkSession
    one = edges.select(F.lit(0).cast("int").alias("graph_id"), "src", "dst")
    graphs = spark.createDataFrame([(0,)], "graph_id int")
    return one, graphs


def single_graph_report(edges: DataFrame) -> DataFrame:
    """Size and exact triangle count of one edge table ``src, dst`` as a single row."""
    one, graphs = _as_one_graph(edges)
    oriented = triangles.stored_orientation(one)
    simple = oriented.edges.select("graph_id", F.col("a").alias("u"), F.col("b").alias("v"))
    stats = graph.graph_stats(one, graphs.withColumn("name", F.lit("")), simple)
    tri = triangles.triangle_count(one, graphs, oriented=oriented)
    return stats.join(tri, "graph_id").select("n_edges", "n_simple", "n_vertices", "max_degree", "triangles")


def single_graph_estimates(edges: DataFrame, params: DataFrame, colors: int = d.COLORS, runs: int = d.RUNS,
                           seed: int = d.SEED) -> DataFrame:
    """Exact count, colouring median and bucket estimate of one edge table as a single row."""
    one, graphs = _as_one_graph(edges)
    oriented = triangles.stored_triangles(one)
    exact = triangles.triangle_count(one, graphs, oriented=oriented).withColumnRenamed("triangles", "exact")
    estimates = buckets.estimate_sweep(one, graphs, params, [colors], runs, seed, oriented=oriented)
    return exact.join(estimates, "graph_id").select("exact", "color_estimate", "bucket_estimate")


def link_suggestions(spark: SparkSession, folder: str, k: int = d.SUGGESTIONS, least: int = d.SHARED_NEIGHBOURS) -> DataFrame:
    """For every vertex the K vertices it is not joined to but shares most neighbours with."""
    return suggestions.link_suggestions(_edges(spark, folder), k, least)


def truss_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every simple edge with the densest triangle-bound core that holds it."""
    return cohesion.truss_numbers(_edges(spark, folder))


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex with the densest core that holds it: a graph's centre against its fringe."""
    return cohesion.core_numbers(_edges(spark, folder))


def tight_groups(spark: SparkSession, folder: str, k: int = d.TIGHT) -> DataFrame:
    """The members of every group of edges that hang together through shared triangles."""
    return cohesion.tight_groups(_edges(spark, folder), k)


def distance_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many pairs of vertices are joined in each graph, and how far apart they are."""
    return distances.distance_report(_edges(spark, folder), _graphs(spark, folder))
