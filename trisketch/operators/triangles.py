"""Exact triangle enumeration by oriented adjacency intersection.

Every simple edge is oriented from the endpoint that is lower in the order
``(degree, id)`` to the higher one. Each vertex keeps its out-neighbours as a
sorted array; in a graph with m edges no array is longer than sqrt(2m), whatever
the hubs. A triangle a < b < c (in that order) is then found exactly once, as an
element c of ``out(a) ∩ out(b)`` on the oriented edge a -> b; such a c comes
after b in the orientation order, so only that suffix of out(a) is shipped. The
two arrays meet through a shuffle join on b; b can be a hub with many incoming edges, so that
join is salted for the few keys whose degree exceeds a share of the total.

Grouped variants (per colour, per bucket, per colour triple, per run) restrict
the edges to a group and count the triangles whose three edges share the group;
the orientation is computed once on the whole graph and stays valid for every
sub-graph.

A job that needs several figures about the same triangles finds them once,
stores them (``stored_triangles``) and reads every figure off the stored ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.graph import GRAPH, per_graph, simple_graph, top_degree_vertices, vertex_degrees
from trisketch.operators.skew import DEFAULT_POLICY, SkewPolicy, hot_keys, salted_join
from trisketch.sources.workspace import store_columns

# Oriented edges carry the degree of their head b, so that (RANK, b) sorts every
# out-neighbour list in the orientation order.
RANK = "b_degree"
# Out-neighbours that one row is expanded into.
BLOCK = 1024


Keep = Callable[[DataFrame], DataFrame]


def _as_is(df: DataFrame) -> DataFrame:
    return df


class Oriented:
    """Oriented edges ``(*by, a, b, b_degree)`` of a simple graph and its hot vertices.

    ``found`` holds the graph's :func:`closures` when they were stored already.
    ``keep`` is applied to every table that is read more than once.
    """

    def __init__(self, edges: DataFrame, hot: DataFrame, by: list[str], found: DataFrame | None = None, keep: Keep = _as_is):
        self.edges = edges
        self.hot = hot
        self.by = by
        self.found = found
        self.keep = keep

    def hot_on(self, column: str) -> dict[str, str]:
        """How a join column meets the hot-vertex table."""
        return {**{c: c for c in self.by}, column: "vertex"}


def orient(simple: DataFrame, by=(GRAPH,), policy: SkewPolicy = DEFAULT_POLICY, keep: Keep = _as_is) -> Oriented:
    """Orient simple edges ``(*by, u, v)`` from lower to higher ``(degree, id)``.

    Extra columns of ``simple`` are carried along. Without ``keep`` nothing is
    stored, and Spark works out the degrees again wherever they are used.
    """
    by = list(by)
    degrees = keep(vertex_degrees(simple.select(*by, "u", "v"), by))
    hot = keep(hot_keys(degrees, [*by, "vertex"], "degree", policy))
    extra = [c for c in simple.columns if c not in (*by, "u", "v")]
    deg_u = degrees.select(*by, F.col("vertex").alias("u"), F.col("degree").alias("_du"))
    deg_v = degrees.select(*by, F.col("vertex").alias("v"), F.col("degree").alias("_dv"))
    with_u = salted_join(simple, deg_u, [*by, "u"], hot, {**{c: c for c in by}, "u": "vertex"}, ["v"])
    with_both = salted_join(with_u, deg_v, [*by, "v"], hot, {**{c: c for c in by}, "v": "vertex"}, ["u"])
    u_first = (F.col("_du") < F.col("_dv")) | ((F.col("_du") == F.col("_dv")) & (F.col("u") < F.col("v")))
    edges = with_both.select(
        *by,
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("a"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("b"),
        F.when(u_first, F.col("_dv")).otherwise(F.col("_du")).alias(RANK),
        *extra,
    )
    return Oriented(edges, hot, by, keep=keep)


def oriented_graph(edges: DataFrame, policy: SkewPolicy = DEFAULT_POLICY,
                   oriented: Oriented | None = None) -> Oriented:
    """The orientation of ``edges``' simple graph, or ``oriented`` when one was computed already."""
    return oriented if oriented is not None else orient(simple_graph(edges), policy=policy)


def stored_orientation(edges: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> Oriented:
    """Orient once and keep the result in the checkpoint folder, for jobs that count many times or on large graphs."""
    oriented = orient(store_columns(simple_graph(edges)), policy=policy, keep=store_columns)
    return Oriented(store_columns(oriented.edges), oriented.hot, oriented.by, keep=store_columns)


def stored_triangles(edges: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> Oriented:
    """The orientation with all triangles found and stored, for jobs that need several figures about them."""
    oriented = stored_orientation(edges, policy)
    found = closures(oriented).where(F.size("common") > 0)
    return Oriented(oriented.edges, oriented.hot, oriented.by, store_columns(found), store_columns)


def found_corners(oriented: Oriented) -> DataFrame:
    """``(*by, a, b, c)``: every triangle of ``oriented`` once."""
    return closures(oriented).select(*oriented.by, "a", "b", F.explode("common").alias("c"))


def closures(oriented: Oriented, edges: DataFrame | None = None, group=(), block: int = BLOCK) -> DataFrame:
    """For every oriented edge a -> b of a group, the array ``common`` of vertices c
    that close a triangle {a, b, c} inside that group; each triangle of the group
    appears under exactly one edge.

    ``edges`` defaults to all oriented edges; pass a filtered or replicated
    version with extra ``group`` columns to count inside sub-graphs.

    A vertex with k out-neighbours sends about k²/2 ids to the join. Its list is
    cut at every ``block``-th neighbour first and the cuts are dealt out, so no
    task writes them all; a list of a single block stays where it is.
    """
    if edges is None and oriented.found is not None:
        return oriented.found
    by = oriented.by
    keys = [*by, *[g for g in group if g not in by]]
    edges = oriented.edges if edges is None else edges
    # Out-neighbours sorted in the orientation order: a vertex c can close a
    # triangle on a -> b only if b precedes c, i.e. c comes after b in out(a).
    ranked = F.array_sort(F.collect_list(F.struct(F.col(RANK).alias("r"), F.col("b").alias("v"))))
    adjacency = oriented.keep(edges.groupBy(*keys, "a").agg(F.transform(ranked, lambda x: x["v"]).alias("out_a")))
    rest = F.slice("out_a", F.col("_cut") + 1, F.size("out_a") - F.col("_cut"))
    # Nothing comes after a last neighbour. Lists of one block are expanded where they are.
    short = adjacency.where(F.size("out_a").between(2, block + 1)).select(*keys, "a", F.col("out_a").alias("rest"))
    long = (
        adjacency.where(F.size("out_a") > block + 1)
        .select(*keys, "a", "out_a", F.explode(F.sequence(F.lit(0), F.size("out_a") - 2, F.lit(block))).alias("_cut"))
        .select(*keys, "a", "_cut", rest.alias("rest"))
        .repartition(*keys, "a", "_cut")
    )
    cuts = short.unionByName(long.drop("_cut"))
    heads = F.slice("rest", 1, F.least(F.lit(block), F.size("rest") - 1))
    pairs = cuts.select(*keys, "a", "rest", F.posexplode(heads).alias("_pos", "b")).select(
        *keys, "a", "b", F.slice("rest", F.col("_pos") + 2, F.size("rest") - F.col("_pos") - 1).alias("after_b"),
    )
    targets = adjacency.select(*keys, F.col("a").alias("b"), F.col("out_a").alias("out_b"))
    joined = salted_join(pairs, targets, [*keys, "b"], oriented.hot, oriented.hot_on("b"), ["a"])
    return joined.select(*keys, "a", "b", F.array_intersect("after_b", "out_b").alias("common"))


def triangle_totals(closing: DataFrame, keys) -> DataFrame:
    """Triangles per group from :func:`closures` output; groups without any have no row."""
    return (
        closing.groupBy(*keys)
        .agg(F.sum(F.size("common")).cast("bigint").alias("triangles"))
        .where(F.col("triangles") > 0)
    )


def triangle_count(edges: DataFrame, graphs: DataFrame, policy: SkewPolicy = DEFAULT_POLICY,
                   oriented: Oriented | None = None) -> DataFrame:
    """Exact number of triangles per graph of ``graphs`` (0 when there are none)."""
    oriented = oriented_graph(edges, policy, oriented)
    counts = triangle_totals(closures(oriented), [GRAPH])
    return per_graph(graphs, counts, {"triangles": 0})


def hub_triangle_share(edges: DataFrame, graphs: DataFrame, k: int, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """How many of each graph's triangles touch one of its ``k`` vertices of highest degree, ties included.

    All triangles are found once; those that no hub is a corner of are taken off
    their number. The share is null for a graph without triangles.
    """
    hubs = store_columns(top_degree_vertices(vertex_degrees(simple_graph(edges)), k).select(GRAPH, "vertex"))
    oriented = stored_triangles(edges, policy)
    rest = found_corners(oriented)
    for corner in "abc":
        rest = rest.join(hubs.withColumnRenamed("vertex", corner), [GRAPH, corner], "left_anti")
    n_hubs = hubs.groupBy(GRAPH).agg(F.count(F.lit(1)).alias("n_hubs"))
    without = rest.groupBy(GRAPH).agg(F.count(F.lit(1)).alias("_without"))
    out = triangle_count(edges, graphs, policy, oriented).join(n_hubs, GRAPH, "left").join(without, GRAPH, "left").fillna({"n_hubs": 0, "_without": 0})
    touching = F.col("triangles") - F.col("_without")
    return out.select(GRAPH, "n_hubs", "triangles", touching.alias("hub_triangles"),
                      F.when(F.col("triangles") > 0, touching / F.col("triangles")).alias("share"))


def triangle_list(edges: DataFrame, policy: SkewPolicy = DEFAULT_POLICY, keep: Keep = _as_is) -> DataFrame:
    """Every triangle once as ``x < y < z``."""
    oriented = orient(keep(simple_graph(edges)), policy=policy, keep=keep)
    found = closures(oriented).select(GRAPH, "a", "b", F.explode("common").alias("c"))
    lo = F.least("a", "b", "c")
    hi = F.greatest("a", "b", "c")
    # The middle vertex is picked by comparison; a sum of ids could overflow.
    mid = (
        F.when((F.col("a") != lo) & (F.col("a") != hi), F.col("a"))
        .when((F.col("b") != lo) & (F.col("b") != hi), F.col("b"))
        .otherwise(F.col("c"))
    )
    return found.select(GRAPH, lo.alias("x"), mid.alias("y"), hi.alias("z"))


def vertex_triangle_counts(edges: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Triangles through each vertex that lies in at least one.

    On edge a -> b with k common vertices, a and b each gain k and every common
    vertex gains 1; partial aggregation keeps hubs cheap.
    """
    oriented = orient(simple_graph(edges), policy=policy)
    closing = closures(oriented).where(F.size("common") > 0).withColumn("_k", F.size("common").cast("bigint"))
    credits = (
        closing.select(GRAPH, F.col("a").alias("vertex"), "_k")
        .unionByName(closing.select(GRAPH, F.col("b").alias("vertex"), "_k"))
        .unionByName(closing.select(GRAPH, F.explode("common").alias("vertex"), F.lit(1).cast("bigint").alias("_k")))
    )
    return credits.groupBy(GRAPH, "vertex").agg(F.sum("_k").cast("bigint").alias("triangles"))


def edge_triangle_support(edges: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Triangles containing each simple edge, zero included.

    Edge a -> b gains |common|; edges {a, c} and {b, c} gain 1 for every common c.
    """
    simple = simple_graph(edges)
    oriented = orient(simple, policy=policy)
    closing = closures(oriented)
    own = closing.select(GRAPH, F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"), F.size("common").cast("bigint").alias("_k"))
    third = closing.where(F.size("common") > 0).select(GRAPH, "a", "b", F.explode("common").alias("c"))
    sides = third.select(GRAPH, F.least("a", "c").alias("u"), F.greatest("a", "c").alias("v"), F.lit(1).cast("bigint").alias("_k")).unionByName(
        third.select(GRAPH, F.least("b", "c").alias("u"), F.greatest("b", "c").alias("v"), F.lit(1).cast("bigint").alias("_k"))
    )
    # Edges without any triangle may be missing from ``closures``; seed every edge with 0.
    zero = simple.select(GRAPH, "u", "v", F.lit(0).cast("bigint").alias("_k"))
    own = own.where(F.col("_k") > 0)
    return zero.unionByName(own).unionByName(sides).groupBy(GRAPH, "u", "v").agg(F.sum("_k").cast("bigint").alias("support"))


def clustering_coefficients(edges: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Local clustering coefficient of every vertex with degree at least 2."""
    degrees = vertex_degrees(simple_graph(edges)).where(F.col("degree") >= 2)
    tri = vertex_triangle_counts(edges, policy)
    out = degrees.join(tri, [GRAPH, "vertex"], "left").fillna({"triangles": 0})
    coefficient = (F.lit(2.0) * F.col("triangles")) / (F.col("degree").cast("double") * (F.col("degree") - 1).cast("double"))
    return out.select(GRAPH, "vertex", "degree", F.col("triangles").cast("bigint").alias("triangles"), coefficient.alias("coefficient"))


def graph_transitivity(edges: DataFrame, graphs: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Closed wedges over all wedges: 3 * triangles / sum of C(degree, 2)."""
    wedges = (
        vertex_degrees(simple_graph(edges))
        .groupBy(GRAPH)
        .agg(F.sum(F.expr("degree * (degree - 1) div 2")).cast("bigint").alias("wedges"))
    )
    tri = triangle_count(edges, graphs, policy)
    out = tri.join(wedges, GRAPH, "left").fillna({"wedges": 0})
    return out.select(
        GRAPH,
        "triangles",
        "wedges",
        F.when(F.col("wedges") > 0, F.lit(3.0) * F.col("triangles") / F.col("wedges")).alias("transitivity"),
    )
