"""Connected components of a link table that is too large for one machine.

In each round every node joins whichever of itself and its neighbours comes first
in a random order, and the links are carried over to the nodes that were joined.
About half of the nodes or more disappear per round, on long paths too, so later
rounds cost little. In the end every node follows the nodes that it joined.
Each round's links are stored in the checkpoint folder, so a lost executor never
replays earlier rounds; they are stored as files, since what Spark infers about a
checkpoint's values would pile up from round to round. Choices are partial aggregates, and they are stored before
the join back, which leaves Spark free to split the join rows of a node that has
very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trisketch.operators.graph import GRAPH
from trisketch.operators.triangles import closures, stored_orientation
from trisketch.sources.workspace import store_columns


def connected_components(links: DataFrame, by=()) -> DataFrame:
    """``links(*by, a, b)`` → ``(*by, node, component)``: the smallest node reachable from each linked node.

    Links of different ``by`` groups stay apart. Nodes without links do not
    appear; links with a null end and links from a node to itself are ignored.
    """
    a, b, by, rounds = F.col("a"), F.col("b"), list(by), []
    edges = store_columns(links.where(a != b).select(*by, "a", "b"))
    # No two whole numbers have the same hash, so it can take their place. Other nodes keep their value beside it.
    whole = isinstance(edges.schema["a"].dataType, (T.LongType, T.IntegerType))
    while not rounds or not edges.isEmpty():
        def place(node, turn=len(rounds)):
            return F.xxhash64(node) if whole else F.struct(F.xxhash64(node, F.lit(turn)).alias("hash"), node.alias("node"))

        both = edges.unionAll(edges.select(*by, b.alias("a"), a.alias("b")))
        first = both.groupBy(*by, "a").agg(F.least(F.min(place(b)), place(a)).alias("joined"))
        joined = store_columns(first if whole else first.withColumn("joined", F.col("joined.node")))
        rounds.append(joined.withColumn("round", F.lit(len(rounds))))
        for end in "ab":
            edges = edges.join(joined.select(*by, F.col("a").alias(end), F.col("joined").alias(f"new_{end}")), [*by, end])
        moved = edges.where("new_a != new_b").select(*by, F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        edges = store_columns(moved.distinct())
    last = rounds.pop()
    while rounds:
        later = last.select(*by, a.alias("joined"), F.col("joined").alias("last"), F.col("round").alias("last_round"))
        last = rounds.pop().join(later, [*by, "joined"], "left").select(
            *by, "a", F.coalesce("last", "joined").alias("joined"), F.coalesce("last_round", "round").alias("round"))
    # The same hash may stand for different nodes in different rounds.
    last, piece = store_columns(last), [*by, "joined", "round"]
    least = store_columns(last.groupBy(*piece).agg(F.min("a").alias("component")))
    return last.join(least, piece).select(*by, a.alias("node"), "component")


def component_report(edges: DataFrame) -> DataFrame:
    """Vertices, simple edges and triangles of every connected piece of each graph, named by its smallest vertex.

    Edges and triangles are summed per vertex first, so only one row per vertex meets the component labels.
    """
    oriented = stored_orientation(edges)
    labels = connected_components(oriented.edges.select(GRAPH, "a", "b"), [GRAPH])
    n_edges = oriented.edges.groupBy(GRAPH, F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("n_edges"))
    triangles = closures(oriented).groupBy(GRAPH, F.col("a").alias("node")).agg(F.sum(F.size("common")).alias("triangles"))
    figures = labels.join(n_edges, [GRAPH, "node"], "left").join(triangles, [GRAPH, "node"], "left")

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)

    return figures.groupBy(GRAPH, "component").agg(F.count(F.lit(1)).alias("n_vertices"), total("n_edges"), total("triangles"))
