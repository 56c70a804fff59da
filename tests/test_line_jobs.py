"""Edge-line jobs against their SQL statements, plus the laws of the writers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duckdb_result
from trisketch.operators.graph import simple_graph
from trisketch.plans import graph_store, line_jobs as jobs
from trisketch.plans import line_sql as sql

CASES = [
    ("read_edge_lines", jobs.read_edge_lines, sql.READ_EDGE_LINES_SQL),
    ("edge_line_quarantine", jobs.edge_line_quarantine, sql.EDGE_LINE_QUARANTINE_SQL),
    ("edge_file_summary", jobs.edge_file_summary, sql.EDGE_FILE_SUMMARY_SQL),
    ("triangle_estimate_job", jobs.triangle_estimate_job, sql.TRIANGLE_ESTIMATE_JOB_SQL),
    ("exact_triangle_job", jobs.exact_triangle_job, sql.EXACT_TRIANGLE_JOB_SQL),
    ("color_estimate_job", jobs.color_estimate_job, sql.COLOR_ESTIMATE_JOB_SQL),
    ("load_edge_files", jobs.load_edge_files, sql.LOAD_EDGE_FILES_SQL),
    ("write_simple_graph_text", jobs.write_simple_graph_text, sql.WRITE_SIMPLE_GRAPH_TEXT_SQL),
    ("triangle_count_update", graph_store.triangle_count_update, sql.TRIANGLE_COUNT_UPDATE_SQL),
    ("merge_edges_into_graph", graph_store.merge_edges_into_graph, sql.MERGE_EDGES_INTO_GRAPH_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_line_job_matches_sql(spark, small_dir, name, job, statement):
    assert_same(job(spark, small_dir), small_dir, statement)


def test_quarantine_and_parsed_split_lines_exactly(spark, small_dir):
    good = jobs.read_edge_lines(spark, small_dir).select("line_id")
    bad = jobs.edge_line_quarantine(spark, small_dir).select("line_id")
    total = spark.read.parquet(f"{small_dir}/edge_lines.parquet").count()
    assert good.count() + bad.count() == total
    assert good.join(bad, "line_id").count() == 0


def test_load_twice_keeps_one_row_per_line(spark, small_dir, tmp_path):
    first = jobs.load_edge_files(spark, small_dir, str(tmp_path / "t")).count()
    again = jobs.load_edge_files(spark, small_dir, str(tmp_path / "t"))
    assert again.count() == first
    assert again.select("line_id").distinct().count() == first


def test_repeated_merge_changes_nothing(spark, small_dir, tmp_path):
    path = str(tmp_path / "g")
    table = graph_store.merge_edges_into_graph(spark, small_dir, path)
    before = sorted(table.collect())
    lines = spark.read.parquet(f"{small_dir}/edge_lines.parquet")
    from trisketch.sources.edge_lines import read_edge_lines

    added = graph_store.merge_edges(spark, path, read_edge_lines(lines).select("graph_id", "src", "dst"))
    assert added is False
    assert sorted(graph_store.read_graph_table(spark, path).collect()) == before


def test_shuffled_lines_keep_every_line(spark, small_dir, tmp_path):
    out = jobs.shuffle_lines_job(spark, small_dir, seed=7, out_dir=str(tmp_path / "s"))
    want = duckdb_result(small_dir, "SELECT graph_id, line_id, value FROM edge_lines")
    got = out.toPandas()
    assert len(got) == len(want)
    assert sorted(got.line_id) == sorted(want.line_id)
    for gid, part in got.groupby("graph_id"):
        assert sorted(part.position) == list(range(len(part)))
    # Same seed, same order; another seed, another order.
    again = jobs.shuffle_lines_job(spark, small_dir, seed=7, out_dir=str(tmp_path / "s2")).toPandas()
    other = jobs.shuffle_lines_job(spark, small_dir, seed=8, out_dir=str(tmp_path / "s3")).toPandas()
    key = ["graph_id", "position"]
    assert list(got.sort_values(key).line_id) == list(again.sort_values(key).line_id)
    assert list(got.sort_values(key).line_id) != list(other.sort_values(key).line_id)
    # The written text holds each graph's lines in position order.
    written = spark.read.option("lineSep", "\n").text(str(tmp_path / "s")).where(F.col("graph_id") == 4).collect()
    assert [r.value for r in written] == list(got[got.graph_id == 4].sort_values("position").value)


def test_merged_lines_are_parsed_once(spark, tiny_dir):
    parsed = simple_graph(graph_store._edges_of_lines(spark, tiny_dir))
    assert parsed.count() > 0
    assert "value" not in parsed._jdf.queryExecution().optimizedPlan().toString()
