"""Jobs over raw edge-file lines (``edge_lines``) and whole-table exports.

The three program jobs parse each graph's lines, set malformed lines aside
instead of failing, count the parsed edges before cleaning and report one row
per graph. Writers use Spark's commit protocol: output becomes visible only when
a job commits, so a rerun after a failure replaces what it writes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.parsing import edge_line_fields
from trisketch.operators import buckets, coloring, graph, shuffle, triangles
from trisketch.plans import defaults as d
from trisketch.sources import edge_lines as lines_src
from trisketch.sources.tables import load_table
from trisketch.sources.workspace import fresh_dir, materialize


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "edge_lines").select("line_id", "graph_id", "value")


def read_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed edge lines as typed endpoints."""
    return lines_src.read_edge_lines(_lines(spark, folder))


def edge_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed edge lines with the reason they were set aside."""
    return lines_src.edge_line_quarantine(_lines(spark, folder))


def edge_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Validation report of each graph's edge file."""
    return lines_src.edge_file_summary(_lines(spark, folder), load_table(spark, folder, "graphs"))


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Write the malformed lines, partitioned by graph; a rerun replaces them."""
    lines_src.edge_line_quarantine(lines).write.mode("overwrite").partitionBy("graph_id").parquet(path)


def _parsed_edges(lines: DataFrame) -> DataFrame:
    """Parse once and store: the parsed edges feed the count and every estimate."""
    return materialize(lines_src.read_edge_lines(lines).select("graph_id", "src", "dst"))


def _named(report: DataFrame, graphs: DataFrame) -> DataFrame:
    return graphs.select("graph_id", "name").join(report, "graph_id", "left")


def triangle_estimate_job_from(lines: DataFrame, graphs: DataFrame, params: DataFrame, colors: int, runs: int, seed: int,
                               quarantine_path: str | None = None) -> DataFrame:
    """Parse, count, and estimate triangles by colouring (median of R) and by edge buckets."""
    if quarantine_path:
        write_quarantine(lines, quarantine_path)
    edges = _parsed_edges(lines)
    counts = graph.edge_count(edges, graphs)
    oriented = triangles.stored_orientation(edges)
    estimates = buckets.estimate_sweep(edges, graphs, params, [colors], runs, seed, oriented=oriented)
    report = counts.join(estimates.drop("colors"), "graph_id")
    return _named(report, graphs).select(
        "graph_id", "name", "n_edges", F.lit(colors).cast("int").alias("colors"), F.lit(runs).cast("int").alias("runs"),
        "color_estimate", "bucket_estimate",
    )


def exact_triangle_job_from(lines: DataFrame, graphs: DataFrame, params: DataFrame, colors: int,
                            quarantine_path: str | None = None) -> DataFrame:
    """Parse, count, and count triangles exactly with the work split over colour triples."""
    if quarantine_path:
        write_quarantine(lines, quarantine_path)
    edges = _parsed_edges(lines)
    counts = graph.edge_count(edges, graphs)
    exact = coloring.triangle_count_colored(edges, graphs, params, colors, 0)
    return _named(counts.join(exact, "graph_id"), graphs).select(
        "graph_id", "name", "n_edges", F.lit(colors).cast("int").alias("colors"), "triangles"
    )


def color_estimate_job_from(lines: DataFrame, graphs: DataFrame, params: DataFrame, colors: int, runs: int,
                            quarantine_path: str | None = None) -> DataFrame:
    """Parse, count, and estimate triangles as the median of R colouring runs."""
    if quarantine_path:
        write_quarantine(lines, quarantine_path)
    edges = _parsed_edges(lines)
    counts = graph.edge_count(edges, graphs)
    est = coloring.triangle_estimate_median(edges, graphs, params, colors, runs)
    return _named(counts.join(est, "graph_id"), graphs).select(
        "graph_id", "name", "n_edges", F.lit(colors).cast("int").alias("colors"), F.lit(runs).cast("int").alias("runs"), "estimate"
    )


def edge_text_triangle_job(spark: SparkSession, path: str, params: DataFrame, colors: int = d.JOB_COLORS, runs: int = d.JOB_RUNS,
                           quarantine_path: str | None = None) -> DataFrame:
    """Edge count, colouring estimate and exact triangle count of every edge text file in ``path``.

    ``path`` is one file or a folder of files; ``params`` are the hash rows of
    the colouring. Malformed lines go to ``quarantine_path`` with file name and
    reason. Empty files get a row of zeros, a missing path is an error.
    """
    files, lines = lines_src.read_edge_files(spark, path)
    graphs = materialize(files.select(F.col("file_name").alias("graph_id")))
    fields = edge_line_fields(F.col("value"))
    parsed = materialize(lines.select(F.col("file_name").alias("graph_id"), fields["src"].alias("src"), fields["dst"].alias("dst"), fields["reason"].alias("reason"),
                                      F.when(fields["reason"].isNotNull(), F.col("value")).alias("value")))
    bad = parsed.where(F.col("reason").isNotNull())
    bad.select(F.col("graph_id").alias("file_name"), "value", "reason").write.mode("overwrite").parquet(quarantine_path or fresh_dir(spark, "edge-quarantine"))
    edges = parsed.where(F.col("reason").isNull()).select("graph_id", "src", "dst")
    oriented = triangles.stored_orientation(edges)
    report = (
        graph.edge_count(edges, graphs)
        .join(bad.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_malformed")), "graph_id", "left").fillna({"n_malformed": 0})
        .join(coloring.triangle_estimate_median(edges, graphs, params, colors, runs, oriented=oriented), "graph_id")
        .join(triangles.triangle_count(edges, graphs, oriented=oriented), "graph_id")
    )
    return report.select(F.col("graph_id").alias("file_name"), "n_edges", "n_malformed", F.lit(colors).alias("colors"), F.lit(runs).alias("runs"),
                         F.col("estimate").alias("color_estimate"), "triangles")


def _job_inputs(spark: SparkSession, folder: str):
    return _lines(spark, folder), load_table(spark, folder, "graphs"), load_table(spark, folder, "hash_params")


def triangle_estimate_job(spark: SparkSession, folder: str, colors: int = d.COLORS, runs: int = d.RUNS, seed: int = d.SEED,
                          quarantine_path: str | None = None) -> DataFrame:
    """First program end to end over the stored edge files."""
    lines, graphs, params = _job_inputs(spark, folder)
    path = quarantine_path or fresh_dir(spark, "edge-quarantine")
    return triangle_estimate_job_from(lines, graphs, params, colors, runs, seed, path)


def exact_triangle_job(spark: SparkSession, folder: str, colors: int = d.EXACT_COLORS,
                       quarantine_path: str | None = None) -> DataFrame:
    """Second program, exact mode, over the stored edge files."""
    lines, graphs, params = _job_inputs(spark, folder)
    path = quarantine_path or fresh_dir(spark, "edge-quarantine")
    return exact_triangle_job_from(lines, graphs, params, colors, path)


def color_estimate_job(spark: SparkSession, folder: str, colors: int = d.JOB_COLORS, runs: int = d.JOB_RUNS,
                       quarantine_path: str | None = None) -> DataFrame:
    """Second program, estimate mode, over the stored edge files."""
    lines, graphs, params = _job_inputs(spark, folder)
    path = quarantine_path or fresh_dir(spark, "edge-quarantine")
    return color_estimate_job_from(lines, graphs, params, colors, runs, path)


def load_edge_files_to(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write typed edges partitioned by graph and the quarantine; rerunning replaces, never adds.

    Dynamic partition overwrite replaces exactly the graphs present in the
    input, so loading the same lines twice, or again after a failed attempt,
    leaves one row per well-formed line.
    """
    spark = lines.sparkSession
    typed = lines_src.read_edge_lines(lines).select("graph_id", "line_id", "src", "dst")
    typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("graph_id").parquet(table_path)
    lines_src.edge_line_quarantine(lines).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "graph_id"
    ).parquet(quarantine_path)
    return spark.read.parquet(table_path).select(F.col("graph_id").cast("int").alias("graph_id"), "line_id", "src", "dst")


def load_edge_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every edge file into a typed edge table, quarantining malformed lines."""
    root = out_dir or fresh_dir(spark, "edge-table")
    return load_edge_files_to(_lines(spark, folder), os.path.join(root, "edges"), os.path.join(root, "quarantine"))


def simple_graph_lines(edges: DataFrame) -> DataFrame:
    """Each simple edge as the text line ``u,v`` in plain decimal."""
    simple = graph.simple_graph(edges)
    return simple.select("graph_id", F.concat_ws(",", F.col("u").cast("string"), F.col("v").cast("string")).alias("value"))


def write_simple_graph_text(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export each graph's simple graph as headerless ``u,v`` lines, one text output per graph."""
    path = out_dir or fresh_dir(spark, "simple-graph-text")
    edges = load_table(spark, folder, "edges").select("graph_id", "src", "dst")
    simple_graph_lines(edges).write.mode("overwrite").partitionBy("graph_id").text(path)
    return spark.read.text(path).select(F.col("graph_id").cast("int").alias("graph_id"), "value")


def shuffle_lines_to(lines: DataFrame, seed: int, path: str | None) -> DataFrame:
    """Every line with a seeded per-graph position; optionally written per graph in that order."""
    positioned = shuffle.seeded_positions(lines.select("graph_id", "line_id", "value"), seed, ["line_id", "value"], group=["graph_id"])
    if path:
        shuffle.write_ordered_text(positioned, F.col("value"), path, order=("position",), partition_by=["graph_id"], mode="overwrite")
    return positioned.select(F.col("graph_id").cast("int").alias("graph_id"), "position", "line_id", "value")


def shuffle_lines_job(spark: SparkSession, folder: str, seed: int = d.SEED, out_dir: str | None = None) -> DataFrame:
    """Write every graph's edge-file lines back out in a seeded random order."""
    path = out_dir or fresh_dir(spark, "shuffled-lines")
    return shuffle_lines_to(_lines(spark, folder), seed, path)


def shuffle_rows(spark: SparkSession, folder: str, seed: int = d.SEED, path: str | None = None) -> DataFrame:
    """The edge table's rows in a seeded random order with dense positions."""
    edges = load_table(spark, folder, "edges").select("graph_id", "src", "dst")
    return shuffle.shuffle_rows(edges, seed, ["graph_id", "src", "dst"], path)
