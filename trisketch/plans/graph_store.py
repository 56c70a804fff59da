"""A stored simple-graph table that new edges are merged into.

The table is a folder of append-only merge folders ``merge=<n>``, each holding
``graph_id, u, v`` rows that no earlier merge holds. A merge anti-joins the
cleaned new edges against the stored ones and appends only what is new, so the
table holds every undirected edge once, merging the same edges again adds
nothing, and the order of merges does not matter. Nothing is rewritten.

A store with triangle counts keeps that table under ``edges`` and, beside it,
what every merge added to each graph's count. The count is written first and
holds only once its edges are stored, so a merge that breaks off is as good as
not begun. One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators import graph
from trisketch.operators.triangle_updates import added_triangles
from trisketch.operators.triangles import closures, orient, triangle_totals
from trisketch.sources import edge_lines as lines_src
from trisketch.sources.tables import load_table, stored_table
from trisketch.sources.workspace import fresh_dir, store_columns

KEYS = ["graph_id", "u", "v"]


def read_graph_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored simple graph, or None when nothing was merged yet."""
    stored = stored_table(spark, path)
    return None if stored is None else stored.select(F.col("graph_id").cast("int").alias("graph_id"), "u", "v")


def _next_merge(spark: SparkSession, path: str) -> int:
    stored = stored_table(spark, path)
    latest = None if stored is None else stored.agg(F.max("merge")).first()[0]
    return 0 if latest is None else int(latest) + 1


def merge_edges(spark: SparkSession, path: str, edges: DataFrame) -> bool:
    """Upsert raw ``graph_id, src, dst`` rows into the stored graph; returns whether any pair was new."""
    cleaned = graph.simple_graph(edges)
    stored = read_graph_table(spark, path)
    new = cleaned if stored is None else cleaned.join(stored, KEYS, "left_anti")
    if new.isEmpty():
        return False
    new.write.mode("overwrite").parquet(f"{path}/merge={_next_merge(spark, path)}")
    return True


def _edges_of_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed edge-file lines, stored: conditions on their ends would otherwise parse each line several times."""
    lines = load_table(spark, folder, "edge_lines").select("line_id", "graph_id", "value")
    return store_columns(lines_src.read_edge_lines(lines).select("graph_id", "src", "dst"))


def merge_edges_into_graph(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the simple graph of ``edges``, merge the parsed edge-file lines into it, return the table."""
    path = out_dir or fresh_dir(spark, "graph-table")
    merge_edges(spark, path, load_table(spark, folder, "edges").select("graph_id", "src", "dst"))
    merge_edges(spark, path, _edges_of_lines(spark, folder))
    return read_graph_table(spark, path)


COUNT_SCHEMA = "graph_id INT, n_new_edges BIGINT, triangles_added BIGINT, merge INT"


def update_triangle_counts(spark: SparkSession, path: str, edges: DataFrame) -> DataFrame:
    """Merge raw ``graph_id, src, dst`` rows into the store at ``path`` and bring its triangle counts up to date.

    Returns ``(graph_id, n_new_edges, triangles_before, triangles_added,
    triangles_after)`` for every stored graph. Only triangles with a new edge
    are looked for; the first merge counts its whole graph.
    """
    stored, merge = read_graph_table(spark, f"{path}/edges"), _next_merge(spark, f"{path}/edges")
    cleaned = graph.simple_graph(edges)
    new = store_columns(cleaned if stored is None else cleaned.join(stored, KEYS, "left_anti"))
    if not new.isEmpty():
        added = triangle_totals(closures(orient(new, keep=store_columns)), ["graph_id"]) if stored is None else added_triangles(stored, new)
        sizes = new.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_new_edges"))
        changes = sizes.join(added.withColumnRenamed("triangles", "triangles_added"), "graph_id", "left").fillna({"triangles_added": 0})
        changes.write.mode("overwrite").parquet(f"{path}/triangles/merge={merge}")
        new.write.mode("overwrite").parquet(f"{path}/edges/merge={merge}")
    counts = stored_table(spark, f"{path}/triangles", COUNT_SCHEMA)
    if counts is None:
        counts = spark.createDataFrame([], COUNT_SCHEMA)

    def total(value: str, which):
        return F.coalesce(F.sum(F.when(which, F.col(value))), F.lit(0)).cast("bigint")

    now, earlier = F.col("merge") == merge, F.col("merge") < merge
    return counts.where(now | earlier).groupBy("graph_id").agg(
        total("n_new_edges", now).alias("n_new_edges"), total("triangles_added", earlier).alias("triangles_before"),
        total("triangles_added", now).alias("triangles_added"), total("triangles_added", now | earlier).alias("triangles_after"))


def triangle_count_update(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the graphs of ``edges`` with their triangle counts, merge the edge-file lines and report what these changed."""
    path = out_dir or fresh_dir(spark, "triangle-store")
    update_triangle_counts(spark, path, load_table(spark, folder, "edges").select("graph_id", "src", "dst"))
    report = update_triangle_counts(spark, path, _edges_of_lines(spark, folder))
    return graph.per_graph(load_table(spark, folder, "graphs"), report, {c: 0 for c in report.columns[1:]})
