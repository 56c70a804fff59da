"""Text export and import of edge lists round-trip exactly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from trisketch.operators.graph import simple_graph
from trisketch.plans import line_jobs
from trisketch.sources.edge_lines import read_edge_lines, read_edge_text


def test_exported_simple_graph_parses_back_exactly(spark, small_dir, tmp_path):
    out = str(tmp_path / "text")
    line_jobs.write_simple_graph_text(spark, small_dir, out)
    edges = spark.read.parquet(f"{small_dir}/edges.parquet").select("graph_id", "src", "dst")
    for graph_id in (1, 2, 3, 4):
        lines = read_edge_text(spark, os.path.join(out, f"graph_id={graph_id}"), graph_id)
        assert lines.select("line_id").distinct().count() == lines.count()
        parsed = read_edge_lines(lines).select("graph_id", F.col("src").alias("u"), F.col("dst").alias("v"))
        want = simple_graph(edges).where(F.col("graph_id") == graph_id)
        assert parsed.count() == want.count()
        assert parsed.exceptAll(want).count() == 0 and want.exceptAll(parsed).count() == 0


def test_text_lines_are_numbered_in_file_order(spark, tmp_path):
    # Made-up edge file with blank, padded and malformed lines.
    content = ["1,2", "", " 3 , 4 ", "x,y", "5,6,7", "8"] * 40
    path = tmp_path / "edges.txt"
    path.write_text("\n".join(content) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        text = read_edge_text(spark, str(path), 9)
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 1
        lines = text.orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [r.line_id for r in lines] == list(range(len(content)))
    assert [r.value for r in lines] == content
    parsed = read_edge_lines(spark.createDataFrame([(r.line_id, r.graph_id, r.value) for r in lines], "line_id bigint, graph_id int, value string"))
    assert parsed.count() == 3 * 40
