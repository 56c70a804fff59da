"""Graph jobs against their SQL statements on the stored tables."""

from __future__ import annotations

import numpy as np
import pytest

from compare import assert_same
from trisketch.operators.coloring import median_estimate
from trisketch.plans import graph_jobs as jobs
from trisketch.plans import graph_sql as sql

CASES = [
    ("simple_graph", jobs.simple_graph, sql.SIMPLE_GRAPH_SQL),
    ("edge_count", jobs.edge_count, sql.EDGE_COUNT_SQL),
    ("vertex_degrees", jobs.vertex_degrees, sql.VERTEX_DEGREES_SQL),
    ("degree_distribution", jobs.degree_distribution, sql.DEGREE_DISTRIBUTION_SQL),
    ("top_degree_vertices", jobs.top_degree_vertices, sql.TOP_DEGREE_VERTICES_SQL),
    ("graph_stats", jobs.graph_stats, sql.GRAPH_STATS_SQL),
    ("edge_quality_profile", jobs.edge_quality_profile, sql.EDGE_QUALITY_PROFILE_SQL),
    ("triangle_count", jobs.triangle_count, sql.TRIANGLE_COUNT_SQL),
    ("hub_triangle_share", jobs.hub_triangle_share, sql.HUB_TRIANGLE_SHARE_SQL),
    ("triangle_list", jobs.triangle_list, sql.TRIANGLE_LIST_SQL),
    ("vertex_triangle_counts", jobs.vertex_triangle_counts, sql.VERTEX_TRIANGLE_COUNTS_SQL),
    ("edge_triangle_support", jobs.edge_triangle_support, sql.EDGE_TRIANGLE_SUPPORT_SQL),
    ("clustering_coefficients", jobs.clustering_coefficients, sql.CLUSTERING_COEFFICIENTS_SQL),
    ("graph_transitivity", jobs.graph_transitivity, sql.GRAPH_TRANSITIVITY_SQL),
    ("vertex_colors", jobs.vertex_colors, sql.VERTEX_COLORS_SQL),
    ("monochrome_edges", jobs.monochrome_edges, sql.MONOCHROME_EDGES_SQL),
    ("triangles_by_color", jobs.triangles_by_color, sql.TRIANGLES_BY_COLOR_SQL),
    ("triangle_estimate_colors", jobs.triangle_estimate_colors, sql.TRIANGLE_ESTIMATE_COLORS_SQL),
    ("color_estimate_runs", jobs.color_estimate_runs, sql.COLOR_ESTIMATE_RUNS_SQL),
    ("triangle_estimate_median", jobs.triangle_estimate_median, sql.TRIANGLE_ESTIMATE_MEDIAN_SQL),
    ("color_class_sizes", jobs.color_class_sizes, sql.COLOR_CLASS_SIZES_SQL),
    ("edge_buckets", jobs.edge_buckets, sql.EDGE_BUCKETS_SQL),
    ("triangles_by_bucket", jobs.triangles_by_bucket, sql.TRIANGLES_BY_BUCKET_SQL),
    ("triangle_estimate_buckets", jobs.triangle_estimate_buckets, sql.TRIANGLE_ESTIMATE_BUCKETS_SQL),
    ("color_triple_edges", jobs.color_triple_edges, sql.COLOR_TRIPLE_EDGES_SQL),
    ("triangles_by_color_triple", jobs.triangles_by_color_triple, sql.TRIANGLES_BY_COLOR_TRIPLE_SQL),
    ("triangle_count_colored", jobs.triangle_count_colored, sql.TRIANGLE_COUNT_COLORED_SQL),
    ("link_suggestions", jobs.link_suggestions, sql.LINK_SUGGESTIONS_SQL),
    ("color_triple_load", jobs.color_triple_load, sql.COLOR_TRIPLE_LOAD_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_graph_job_matches_sql(spark, small_dir, name, job, statement):
    assert_same(job(spark, small_dir), small_dir, statement)


def test_median_of_runs_is_exact_beyond_doubles(spark):
    rows = [(1, 2**53 + 1), (1, 2**53 + 3), (1, 5), (2, 2**62 + 1), (2, 2**62 + 4), (3, 7)]
    found = median_estimate(spark.createDataFrame(rows, "graph_id int, estimate bigint"))
    assert dict(map(tuple, found.collect())) == {1: 2**53 + 1, 2: 2**62 + 2, 3: 7}


def test_stability_holds_the_quartiles_of_the_runs(spark, small_dir):
    runs: dict[int, list] = {}
    for r in jobs.color_estimate_runs(spark, small_dir, colors=4, runs=4).collect():
        runs.setdefault(r["graph_id"], []).append(r["estimate"])
    found = jobs.triangle_estimate_stability(spark, small_dir, color_counts=[1, 4], runs=4).collect()
    assert len(found) == 2 * len(runs)
    for r in found:
        if r["colors"] == 4:
            assert list(r)[3:] == pytest.approx(np.quantile(runs[r["graph_id"]], [0, 0.25, 0.5, 0.75, 1]).tolist())
        else:
            assert len(set(list(r)[3:])) == 1


def test_single_graph_report_shares_the_simple_graph(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 2), (3, 4), (5, 5), (None, 1)], "src bigint, dst bigint")
    report = jobs.single_graph_report(edges)
    assert [tuple(r) for r in report.collect()] == [(6, 4, 4, 3, 1)]
    # Only the count of raw rows still reads them.
    assert "least(src" not in report._jdf.queryExecution().optimizedPlan().toString()
