"""Vertices that are not joined but share many neighbours.

Two vertices share a neighbour when both are in its neighbour list, so the pairs
within every list are counted. A hub's list has too many pairs for that, and few
of them are among the best of any vertex:

* Lists longer than a block are not paired. Every vertex remembers the hubs it is
  joined to instead, and a pair found in another list adds those that both remember.
* Pairs that share nothing but hubs are compared by kind: vertices joined to the
  same hubs are of one kind, and all of a kind share equally many hubs with a
  given vertex. Only the smallest ids of a kind can then be among its best, and
  so many of them are taken that its own neighbours may drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.operators.graph import GRAPH, check_positive, incidences, simple_graph
from trisketch.sources.workspace import store_columns

BLOCK = 256


def _within_lists(listed: DataFrame, hubs_of: DataFrame) -> DataFrame:
    """``(graph_id, x, y, n, hubs)``, x < y, once for every neighbour that ``listed`` shows them to share, with the hubs they share."""
    members = listed.join(hubs_of, [GRAPH, "vertex"], "left").select(
        GRAPH, F.col("neighbour").alias("shared"), F.struct(F.col("vertex").alias("v"), "hubs").alias("member"))
    lists = members.groupBy(GRAPH, "shared").agg(F.sort_array(F.collect_list("member")).alias("ys")).where(F.size("ys") > 1)
    pairs = lists.select(GRAPH, F.posexplode("ys").alias("nth", "x"), "ys").select(
        GRAPH, "x", F.explode(F.slice("ys", F.col("nth") + 2, F.size("ys"))).alias("y"))
    both = F.when(F.col("x.hubs").isNotNull() & F.col("y.hubs").isNotNull(), F.size(F.array_intersect("x.hubs", "y.hubs"))).otherwise(0)
    return pairs.select(GRAPH, F.col("x.v").alias("x"), F.col("y.v").alias("y"), F.lit(1).alias("n"), both.alias("hubs"))


def _by_kind(around: DataFrame, hubs_of: DataFrame, k: int, least: int) -> DataFrame:
    """``(graph_id, x, y, n, hubs)`` for pairs x < y that share ``least`` hubs or more: all that can be among the ``k`` best of either."""
    several = hubs_of.where(F.size("hubs") >= least)
    kinds = store_columns(several.select(GRAPH, "hubs").distinct().withColumn("kind", F.monotonically_increasing_id()))
    place = F.row_number().over(Window.partitionBy(GRAPH, "kind").orderBy("vertex"))
    members = store_columns(several.join(kinds, [GRAPH, "hubs"]).select(GRAPH, "kind", "vertex", place.cast("bigint").alias("nth")))
    hubs = kinds.select(GRAPH, "kind", F.explode("hubs").alias("hub"))
    alike = hubs.join(hubs.withColumnRenamed("kind", "other"), [GRAPH, "hub"]).groupBy(GRAPH, "kind", "other").agg(
        F.count(F.lit(1)).cast("int").alias("hubs")).where(F.col("hubs") >= least)
    joined = around.join(members.select(GRAPH, F.col("vertex").alias("neighbour"), F.col("kind").alias("other")), [GRAPH, "neighbour"]).groupBy(
        GRAPH, "vertex", "other").agg(F.count(F.lit(1)).alias("joined"))
    # A vertex may meet itself and its neighbours in a kind, so that many more are taken.
    enough = F.lit(k + 1) + F.coalesce("joined", F.lit(0))
    wanted = members.drop("nth").join(alike, [GRAPH, "kind"]).join(joined, [GRAPH, "vertex", "other"], "left").select(
        GRAPH, "vertex", F.col("other").alias("kind"), "hubs", F.explode(F.sequence(F.lit(1).cast("bigint"), enough)).alias("nth"))
    met = wanted.join(members.withColumnRenamed("vertex", "met"), [GRAPH, "kind", "nth"]).where("vertex != met")
    return met.select(GRAPH, F.least("vertex", "met").alias("x"), F.greatest("vertex", "met").alias("y"), F.lit(0).alias("n"), "hubs")


def shared_neighbours(simple: DataFrame, least: int, k: int = 10, block: int = BLOCK) -> DataFrame:
    """``(graph_id, x, y, common)`` for vertices x < y that are not joined and share at least ``least`` neighbours.

    Pairs that share only hubs, vertices with more than ``block`` neighbours, may
    be missing where neither is among the ``k`` best of the other.
    """
    around = incidences(simple)
    hubs = store_columns(around.groupBy(GRAPH, "vertex").agg(F.count(F.lit(1)).alias("degree")).where(F.col("degree") > block).select(
        GRAPH, F.col("vertex").alias("neighbour")))
    hubs_of = store_columns(around.join(hubs, [GRAPH, "neighbour"]).groupBy(GRAPH, "vertex").agg(F.sort_array(F.collect_list("neighbour")).alias("hubs")))
    found = _within_lists(around.join(hubs, [GRAPH, "neighbour"], "left_anti"), hubs_of).unionByName(_by_kind(around, hubs_of, k, least))
    # Edges join the count as rows of their own, so joined pairs drop out without another shuffle.
    joined = simple.select(GRAPH, F.col("u").alias("x"), F.col("v").alias("y"), F.lit(None).cast("int").alias("n"), F.lit(0).alias("hubs"))
    counts = found.unionByName(joined).groupBy(GRAPH, "x", "y").agg(
        (F.sum("n") + F.max("hubs")).alias("common"), F.count(F.when(F.col("n").isNull(), 1)).alias("_joined"))
    return counts.where((F.col("_joined") == 0) & (F.col("common") >= least)).select(GRAPH, "x", "y", "common")


def link_suggestions(edges: DataFrame, k: int, least: int, block: int = BLOCK) -> DataFrame:
    """For every vertex the ``k`` vertices it is not joined to but shares most neighbours with, at least ``least``.

    Ranks go by shared neighbours, then by the smaller id. Every task keeps only
    its best ``k`` per vertex before they are brought together.
    """
    check_positive(K=k, M=least)
    found = shared_neighbours(store_columns(simple_graph(edges)), least, k, block)
    ways = F.explode(F.array(F.struct(F.col("x").alias("vertex"), F.col("y").alias("suggested")), F.struct(F.col("y").alias("vertex"), F.col("x").alias("suggested"))))
    rank = F.row_number().over(Window.partitionBy(GRAPH, "vertex").orderBy(F.desc("common"), "suggested"))
    return found.select(GRAPH, ways.alias("way"), "common").select(GRAPH, "way.*", "common").withColumn("rank", rank).where(F.col("rank") <= k)
