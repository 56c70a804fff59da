"""Vertex colourings: the colour-class triangle estimate and the exact colour-triple count.

A colouring gives vertex x the colour h(x; a, b, C) from one hash_params row.
Colours are computed from the id alone, inline, so no colour table is ever
joined. The hash rows for R runs are a table of at most 32 rows, broadcast.

* Estimate: keep the edges whose endpoints share a colour (about 1/C of them),
  count the triangles inside each colour class and scale by C squared; the
  reported value is the median over R hash rows.
* Exact: every triangle belongs to the sorted triple of its vertex colours, so
  the counts of all triples add up to the exact total. The triples also divide
  the edges into overlapping parts, each edge (u, v) under every sorted
  (h(u), h(v), i), that can be worked on apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import modular_hash
from trisketch.operators.graph import GRAPH, check_positive, per_graph, simple_graph
from trisketch.operators.skew import DEFAULT_POLICY, SkewPolicy
from trisketch.operators.triangles import RANK, Oriented, closures, found_corners, oriented_graph, triangle_totals

MAX_RUNS = 32


def hash_runs(hash_params: DataFrame, runs: int) -> DataFrame:
    """The hash rows 0..runs-1 as ``run, hash_p, hash_a, hash_b``: at most 32 rows, safe to broadcast."""
    check_positive(R=runs)
    if runs > MAX_RUNS:
        raise ValueError(f"R must be at most {MAX_RUNS}")
    return F.broadcast(
        hash_params.where(F.col("hash_id") < runs).select(
            F.col("hash_id").cast("int").alias("run"),
            F.col("p").alias("hash_p"), F.col("a").alias("hash_a"), F.col("b").alias("hash_b"),
        )
    )


def hash_row(hash_params: DataFrame, row: int = 0) -> DataFrame:
    """One hash row as a broadcastable ``run, hash_p, hash_a, hash_b`` table."""
    if row < 0 or row >= MAX_RUNS:
        raise ValueError(f"hash row must be in 0..{MAX_RUNS - 1}")
    return F.broadcast(
        hash_params.where(F.col("hash_id") == row).select(
            F.col("hash_id").cast("int").alias("run"),
            F.col("p").alias("hash_p"), F.col("a").alias("hash_a"), F.col("b").alias("hash_b"),
        )
    )


def colour(x, colors: int):
    """Colour of a vertex column using the ``hash_p, hash_a, hash_b`` columns of a joined hash row."""
    return modular_hash(x, F.col("hash_a"), F.col("hash_b"), colors, F.col("hash_p"))


def simple_vertices(simple: DataFrame) -> DataFrame:
    return simple.select(GRAPH, F.col("u").alias("vertex")).unionByName(
        simple.select(GRAPH, F.col("v").alias("vertex"))
    ).distinct()


def vertex_colors(edges: DataFrame, hash_params: DataFrame, colors: int, row: int = 0) -> DataFrame:
    """Colour of every vertex of the simple graph under hash row ``row``."""
    check_positive(C=colors)
    vertices = simple_vertices(simple_graph(edges))
    return vertices.crossJoin(hash_row(hash_params, row)).select(GRAPH, "vertex", colour(F.col("vertex"), colors).alias("color"))


def monochrome_edges(edges: DataFrame, hash_params: DataFrame, colors: int, row: int = 0) -> DataFrame:
    """Simple edges whose endpoints share a colour, with that colour."""
    check_positive(C=colors)
    simple = simple_graph(edges).crossJoin(hash_row(hash_params, row))
    return simple.where(colour(F.col("u"), colors) == colour(F.col("v"), colors)).select(
        GRAPH, colour(F.col("u"), colors).alias("color"), "u", "v"
    )


def _monochrome_closures(edges: DataFrame, runs: DataFrame, colors: int, policy: SkewPolicy,
                         oriented: Oriented | None = None) -> DataFrame:
    """Closures inside each (run, colour) class of the oriented simple graph."""
    oriented = oriented_graph(edges, policy, oriented)
    coloured = (
        oriented.edges.crossJoin(runs)
        .where(colour(F.col("a"), colors) == colour(F.col("b"), colors))
        .select(GRAPH, "run", colour(F.col("a"), colors).alias("color"), "a", "b", RANK)
    )
    return closures(oriented, coloured, group=("run", "color"))


def one_colour(corners: DataFrame, colors) -> DataFrame:
    """The triangles whose corners a, b and c share a colour under the hash row beside them."""
    first = colour(F.col("a"), colors)
    return corners.where((first == colour(F.col("b"), colors)) & (first == colour(F.col("c"), colors)))


def triangles_by_color(edges: DataFrame, hash_params: DataFrame, colors: int, row: int = 0,
                       policy: SkewPolicy = DEFAULT_POLICY, oriented: Oriented | None = None) -> DataFrame:
    """Triangles whose three vertices share colour c, per graph and colour."""
    check_positive(C=colors)
    closing = _monochrome_closures(edges, hash_row(hash_params, row), colors, policy, oriented)
    return triangle_totals(closing, [GRAPH, "color"])


def color_estimate_runs(edges: DataFrame, graphs: DataFrame, hash_params: DataFrame, colors: int, runs: int,
                        policy: SkewPolicy = DEFAULT_POLICY, oriented: Oriented | None = None) -> DataFrame:
    """C² times the one-colour triangles, per graph and run; runs without any give 0."""
    check_positive(C=colors)
    run_table = hash_runs(hash_params, runs)
    if oriented is not None and oriented.found is not None:
        totals = one_colour(found_corners(oriented).crossJoin(run_table), colors).groupBy(GRAPH, "run").agg(F.count(F.lit(1)).alias("_t"))
    else:
        closing = _monochrome_closures(edges, run_table, colors, policy, oriented)
        totals = closing.groupBy(GRAPH, "run").agg(F.sum(F.size("common")).cast("bigint").alias("_t"))
    grid = graphs.select(GRAPH).crossJoin(run_table.select("run"))
    return grid.join(totals, [GRAPH, "run"], "left").select(
        GRAPH, "run", (F.coalesce(F.col("_t"), F.lit(0)) * F.lit(colors * colors)).cast("bigint").alias("estimate")
    )


def triangle_estimate_colors(edges: DataFrame, graphs: DataFrame, hash_params: DataFrame, colors: int, row: int = 0,
                             policy: SkewPolicy = DEFAULT_POLICY, oriented: Oriented | None = None) -> DataFrame:
    """One colouring estimate per graph with hash row ``row``."""
    per_colour = triangles_by_color(edges, hash_params, colors, row, policy, oriented)
    totals = per_colour.groupBy(GRAPH).agg((F.sum("triangles") * F.lit(colors * colors)).cast("bigint").alias("estimate"))
    return per_graph(graphs, totals, {"estimate": 0})


def exact_median(values: Column) -> Column:
    """Median of non-negative integers, one per run, without rounding; the mean of the middle two is truncated."""
    ordered = F.sort_array(F.collect_list(values))
    low = F.get(ordered, F.floor((F.size(ordered) - 1) / 2).cast("int"))
    high = F.get(ordered, F.floor(F.size(ordered) / 2).cast("int"))
    return low + F.shiftright(high - low, 1)


def estimate_stability(edges: DataFrame, graphs: DataFrame, hash_params: DataFrame, color_counts, runs: int,
                       oriented: Oriented | None = None) -> DataFrame:
    """Spread of the R separate estimates per graph and colour count: extremes and interpolated quartiles."""
    out = None
    for colors in sorted(set(color_counts)):
        one = color_estimate_runs(edges, graphs, hash_params, colors, runs, oriented=oriented).groupBy(GRAPH).agg(
            F.lit(colors).alias("colors"), F.lit(runs).alias("runs"), F.min("estimate").alias("min_estimate"),
            F.percentile("estimate", 0.25).alias("q1"), F.percentile("estimate", 0.5).alias("median_estimate"),
            F.percentile("estimate", 0.75).alias("q3"), F.max("estimate").alias("max_estimate"))
        out = one if out is None else out.unionByName(one)
    if out is None:
        raise ValueError("give at least one colour count")
    return out


def median_estimate(runs: DataFrame) -> DataFrame:
    """Median of the per-run estimates (mean of the middle two for even R), truncated toward zero."""
    return runs.groupBy(GRAPH).agg(exact_median(F.col("estimate")).alias("estimate"))


def triangle_estimate_median(edges: DataFrame, graphs: DataFrame, hash_params: DataFrame, colors: int, runs: int,
                             policy: SkewPolicy = DEFAULT_POLICY, oriented: Oriented | None = None) -> DataFrame:
    """The colouring estimate as reported: the median of R runs, one hash row each."""
    return median_estimate(color_estimate_runs(edges, graphs, hash_params, colors, runs, policy, oriented))


def color_class_sizes(edges: DataFrame, hash_params: DataFrame, colors: int, runs: int) -> DataFrame:
    """Vertices and one-colour edges of each colour class, per graph and run, zeros included."""
    check_positive(C=colors)
    run_table = hash_runs(hash_params, runs)
    simple = simple_graph(edges)
    vertices = (
        simple_vertices(simple).crossJoin(run_table)
        .groupBy(GRAPH, "run", colour(F.col("vertex"), colors).alias("color"))
        .agg(F.count(F.lit(1)).alias("n_vertices"))
    )
    mono = (
        simple.crossJoin(run_table)
        .where(colour(F.col("u"), colors) == colour(F.col("v"), colors))
        .groupBy(GRAPH, "run", colour(F.col("u"), colors).alias("color"))
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )
    present = simple.select(GRAPH).distinct()
    grid = present.crossJoin(run_table.select("run")).withColumn("color", F.explode(F.sequence(F.lit(0), F.lit(colors - 1))))
    return (
        grid.join(vertices, [GRAPH, "run", "color"], "left")
        .join(mono, [GRAPH, "run", "color"], "left")
        .fillna({"n_vertices": 0, "n_edges": 0})
        .select(GRAPH, "run", "color", "n_vertices", "n_edges")
    )


def _triple(first, second, third):
    """Sorted colour triple of three INT columns as (c0, c1, c2)."""
    lo = F.least(first, second, third)
    hi = F.greatest(first, second, third)
    mid = first + second + third - lo - hi
    return lo, mid, hi


def color_triple_edges(edges: DataFrame, hash_params: DataFrame, colors: int, row: int = 0) -> DataFrame:
    """Each simple edge C times, keyed by sorted (h(u), h(v), i) for i in 0..C-1."""
    check_positive(C=colors)
    simple = simple_graph(edges).crossJoin(hash_row(hash_params, row))
    replicated = simple.select(
        GRAPH, "u", "v",
        colour(F.col("u"), colors).alias("_cu"),
        colour(F.col("v"), colors).alias("_cv"),
        F.explode(F.sequence(F.lit(0), F.lit(colors - 1))).alias("i"),
    )
    c0, c1, c2 = _triple(F.col("_cu"), F.col("_cv"), F.col("i"))
    return replicated.select(GRAPH, "u", "v", F.col("i").cast("int").alias("i"),
                             c0.cast("int").alias("c0"), c1.cast("int").alias("c1"), c2.cast("int").alias("c2"))


def triangles_by_color_triple(edges: DataFrame, hash_params: DataFrame, colors: int, row: int = 0,
                              policy: SkewPolicy = DEFAULT_POLICY, oriented: Oriented | None = None) -> DataFrame:
    """Triangles owned by each sorted colour triple; each triangle has exactly one owner.

    A triangle goes to its owner when it is found, so the edges are shuffled once, not once per colour.
    """
    check_positive(C=colors)
    found = closures(oriented_graph(edges, policy, oriented)).where(F.size("common") > 0)
    found = found.select(GRAPH, "a", "b", F.explode("common").alias("c")).crossJoin(hash_row(hash_params, row))
    c0, c1, c2 = _triple(*[colour(F.col(x), colors) for x in ("a", "b", "c")])
    return found.groupBy(GRAPH, c0.cast("int").alias("c0"), c1.cast("int").alias("c1"), c2.cast("int").alias("c2")).agg(
        F.count(F.lit(1)).alias("triangles"))


def triangle_count_colored(edges: DataFrame, graphs: DataFrame, hash_params: DataFrame, colors: int, row: int = 0,
                           policy: SkewPolicy = DEFAULT_POLICY, oriented: Oriented | None = None) -> DataFrame:
    """Exact triangles per graph as the sum over colour triples (independent of C and the row)."""
    by_triple = triangles_by_color_triple(edges, hash_params, colors, row, policy, oriented)
    totals = by_triple.groupBy(GRAPH).agg(F.sum("triangles").cast("bigint").alias("triangles"))
    return per_graph(graphs, totals, {"triangles": 0})


def color_triple_load(edges: DataFrame, hash_params: DataFrame, colors: int, row: int = 0) -> DataFrame:
    """Replicated edges per sorted colour triple, all C(C+1)(C+2)/6 triples, zeros included."""
    check_positive(C=colors)
    replicated = color_triple_edges(edges, hash_params, colors, row)
    counts = replicated.groupBy(GRAPH, "c0", "c1", "c2").agg(F.count(F.lit(1)).alias("n_edges"))
    triples = simple_graph(edges).select(GRAPH).distinct()
    for name, first in (("c0", F.lit(0)), ("c1", F.col("c0")), ("c2", F.col("c1"))):
        triples = triples.withColumn(name, F.explode(F.sequence(first, F.lit(colors - 1))))
    return (
        triples.join(counts, [GRAPH, "c0", "c1", "c2"], "left")
        .fillna({"n_edges": 0})
        .select(GRAPH, "c0", "c1", "c2", "n_edges")
    )
