"""Triangles that new edges close, found from the new edges alone.

Every triangle with a new edge consists of edges that touch an end of a new one,
so only those are read from the stored graph. Each new edge looks for its third
vertex among the neighbours of the end that has fewer; the sum of these smaller
degrees stays within a constant times m^1.5, whatever the hubs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.graph import GRAPH, incidences
from trisketch.sources.workspace import materialize


def added_triangles(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Triangles per graph that need at least one edge of ``new``, each counted once; graphs without any have no row.

    Both are simple graphs ``(graph_id, u, v)`` without a common edge.
    """
    fresh = [GRAPH, "fresh"]
    ends = incidences(new).select(GRAPH, "vertex").distinct()
    both = incidences(new.withColumn("fresh", F.lit(1)), fresh).unionByName(incidences(stored.withColumn("fresh", F.lit(0)), fresh))
    near = materialize(both.join(ends, [GRAPH, "vertex"], "left_semi"))
    degrees = near.groupBy(GRAPH, "vertex").agg(F.count(F.lit(1)).alias("degree"))
    for end, degree in (("u", "du"), ("v", "dv")):
        new = new.join(degrees.select(GRAPH, F.col("vertex").alias(end), F.col("degree").alias(degree)), [GRAPH, end])
    u_first = F.col("du") <= F.col("dv")
    sides = new.select(GRAPH, F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("low"), F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("high"))
    corners = near.select(GRAPH, F.col("vertex").alias("low"), F.col("neighbour").alias("third"), F.col("fresh").alias("one"))
    closing = near.select(GRAPH, F.col("vertex").alias("high"), F.col("neighbour").alias("third"), F.col("fresh").alias("two"))
    found = sides.join(corners, [GRAPH, "low"]).join(closing, [GRAPH, "high", "third"])
    # A triangle with k new edges is found k times; sixths keep the sum whole.
    return found.groupBy(GRAPH).agg(F.expr("sum(6 div (1 + one + two)) div 6").alias("triangles"))
