"""Triangles estimated while edges arrive, with a bounded number of edges held per graph.

Every vertex has a random number. The level of an edge is how many of the
lowest bits the numbers of its two ends share, so an edge reaches level L with a
chance of 2^-L, and a triangle reaches it whole with 4^-L: once two of its edges
do, the third does too. Each graph holds its distinct edges from the lowest level
on at which at most M remain. That set depends only on which edges there are, not
on their order, on repeats or on where the stream is cut; and it never needs an
edge that was let go earlier.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.operators.graph import GRAPH, check_positive, simple_graph
from trisketch.operators.triangles import triangle_count
from trisketch.streaming.batch_store import BatchStore

EDGE_SCHEMA = f"{GRAPH} INT, src BIGINT, dst BIGINT"
HELD_SCHEMA = f"{GRAPH} INT, u BIGINT, v BIGINT, level INT"
GRAPH_SCHEMA = f"{GRAPH} INT, n_edges BIGINT, from_level INT"
_BITS = 62


def edge_level(u: str, v: str, seed: int):
    """How many of the lowest bits the random numbers of both ends share, at most 62."""
    differ = F.xxhash64(F.lit(seed), GRAPH, u).bitwiseXOR(F.xxhash64(F.lit(seed), GRAPH, v))
    # The added top bit keeps the number positive and ends the count.
    differ = differ.bitwiseAND(F.lit((1 << _BITS) - 1)).bitwiseOR(F.lit(1 << _BITS))
    return F.bit_count(differ.bitwiseAND(-differ) - 1).cast("int")


def lowest_levels(held: DataFrame, max_edges: int) -> DataFrame:
    """``(graph_id, from_level)``: the lowest level from which on at most ``max_edges`` edges of a graph remain."""
    down = Window.partitionBy(GRAPH).orderBy(F.desc("level"))
    from_here = held.groupBy(GRAPH, "level").agg(F.count(F.lit(1)).alias("n")).withColumn("n", F.sum("n").over(down))
    too_many = F.max(F.when(F.col("n") > max_edges, F.col("level") + 1))
    return from_here.groupBy(GRAPH).agg(F.coalesce(too_many, F.lit(0)).alias("from_level"))


class TriangleStream:
    """Edges held per graph in ``state_dir``, advanced by every micro-batch."""

    def __init__(self, spark: SparkSession, state_dir: str, max_edges: int, seed: int):
        check_positive(M=max_edges)
        self.state_dir, self.max_edges, self.seed = state_dir, max_edges, seed
        self.store = BatchStore(spark, state_dir)
        self.store.keep_settings(spark.createDataFrame([(max_edges, seed)], "max_edges BIGINT, seed BIGINT"))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        graphs = self.store.after("graphs", batch_id - 1, GRAPH_SCHEMA)
        new = simple_graph(batch).withColumn("level", edge_level("u", "v", self.seed)).join(graphs, GRAPH, "left")
        new = new.where(F.col("level") >= F.coalesce("from_level", F.lit(0))).select(GRAPH, "u", "v", "level")
        merged = self.store.after("held", batch_id - 1, HELD_SCHEMA).unionByName(new).distinct().persist()
        levels = lowest_levels(merged, self.max_edges)
        self.store.write("held", batch_id, merged.join(levels, GRAPH).where("level >= from_level").select(GRAPH, "u", "v", "level"))
        # An edge let go earlier keeps its graph's level from falling again.
        counts = batch.where("src is not null and dst is not null").groupBy(GRAPH).agg(F.count(F.lit(1)).alias("n_edges"))
        seen = graphs.unionByName(counts.withColumn("from_level", F.lit(0))).unionByName(levels.withColumn("n_edges", F.lit(0).cast("bigint")))
        self.store.write("graphs", batch_id, seen.groupBy(GRAPH).agg(F.sum("n_edges").alias("n_edges"), F.max("from_level").alias("from_level")))
        self.store.commit(batch_id)
        merged.unpersist()

    def run(self, edges: DataFrame, graphs: DataFrame) -> DataFrame:
        """Process what the stream ``edges`` has to offer and report the graphs of ``graphs``."""
        writer = edges.writeStream.option("checkpointLocation", os.path.join(self.state_dir, "checkpoint"))
        writer.foreachBatch(self._process).trigger(availableNow=True).start().awaitTermination()
        return self.report(graphs)

    def report(self, graphs: DataFrame) -> DataFrame:
        """``(graph_id, n_edges, max_edges, n_kept, estimate)``; the estimate is exact while no edge was let go."""
        held, seen = self.store.latest("held", HELD_SCHEMA), self.store.latest("graphs", GRAPH_SCHEMA)
        kept = held.groupBy(GRAPH).agg(F.count(F.lit(1)).alias("n_kept"))
        whole = triangle_count(held.select(GRAPH, F.col("u").alias("src"), F.col("v").alias("dst")), graphs)
        out = whole.join(seen, GRAPH, "left").join(kept, GRAPH, "left").fillna(0, ["n_edges", "from_level", "n_kept"])
        return out.select(GRAPH, "n_edges", F.lit(self.max_edges).cast("bigint").alias("max_edges"), "n_kept",
                          (F.col("triangles") * F.pow(F.lit(4.0), "from_level")).cast("bigint").alias("estimate"))


def triangles_of_files(spark: SparkSession, edges_path: str, graphs: DataFrame, state_dir: str, max_edges: int, seed: int,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The estimate for each graph from all edge files in ``edges_path``, read as a stream."""
    reader = spark.readStream.schema(EDGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return TriangleStream(spark, state_dir, max_edges, seed).run(reader.parquet(edges_path), graphs)
