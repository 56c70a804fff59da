"""Graph operators on small hand-built edge tables with known answers."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from trisketch.functions.hashing import PRIME
from trisketch.operators import coloring, graph, triangles
from trisketch.operators.skew import SkewPolicy
from trisketch.plans import graph_jobs
from trisketch.sources.workspace import store_columns

EDGE_SCHEMA = "graph_id int, src bigint, dst bigint"
MAX = 9223372036854775807


def edges_of(spark, pairs, graph_id=1):
    return spark.createDataFrame([(graph_id, s, d) for s, d in pairs], EDGE_SCHEMA)


def graphs_of(spark, ids=(1,)):
    return spark.createDataFrame([(i, f"g{i}") for i in ids], "graph_id int, name string")


@pytest.fixture(scope="module")
def params(spark):
    # Hash rows for the tests: (hash_id, p, a, b, sign_a, sign_b).
    rows = [(0, PRIME, 1237, 4099, 3571, 211), (1, PRIME, 5521, 307, 6673, 5003), (2, PRIME, 7717, 6007, 929, 2741),
            (3, PRIME, 2903, 1511, 7213, 3907), (4, PRIME, 4447, 7001, 1873, 6421)]
    return spark.createDataFrame(rows, "hash_id int, p bigint, a bigint, b bigint, sign_a bigint, sign_b bigint")


def count(spark, pairs, **kw):
    rows = triangles.triangle_count(edges_of(spark, pairs), graphs_of(spark), **kw).collect()
    return rows[0].triangles


def brute_force(pairs):
    adj = {}
    for s, d in pairs:
        if s is None or d is None or s == d:
            continue
        adj.setdefault(s, set()).add(d)
        adj.setdefault(d, set()).add(s)
    return sum(1 for x, y, z in itertools.combinations(sorted(adj), 3) if y in adj[x] and z in adj[x] and z in adj[y])


def test_path_has_no_triangle(spark):
    assert count(spark, [(1, 2), (2, 3)]) == 0


def test_clique_of_five(spark, params):
    pairs = list(itertools.combinations(range(1, 6), 2))
    assert count(spark, pairs) == 10
    for c in (1, 2, 3, 5):
        got = coloring.triangle_count_colored(edges_of(spark, pairs), graphs_of(spark), params, c).collect()[0].triangles
        assert got == 10


def test_dirty_triangle(spark):
    pairs = [(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3)]
    e = edges_of(spark, pairs)
    assert graph.edge_count(e, graphs_of(spark)).collect()[0].n_edges == 6
    assert graph.simple_graph(e).count() == 3
    assert count(spark, pairs) == 1


def test_null_endpoint_is_dropped(spark):
    e = edges_of(spark, [(1, 2), (2, 3), (1, None)])
    assert graph.simple_graph(e).count() == 2
    assert graph.edge_count(e, graphs_of(spark)).collect()[0].n_edges == 2


def test_negative_ids_and_colours(spark, params):
    pairs = [(-1, -2), (-2, -3), (-3, -1)]
    assert count(spark, pairs) == 1
    colours = {r.vertex: r.color for r in coloring.vertex_colors(edges_of(spark, pairs), params, 4, 0).collect()}
    assert colours == {-3: 0, -2: 1, -1: 2}


def test_largest_id_does_not_overflow(spark, params):
    colours = {r.vertex: r.color for r in coloring.vertex_colors(edges_of(spark, [(1, MAX)]), params, 4, 0).collect()}
    assert colours == {1: 0, MAX: 3}
    assert count(spark, [(1, MAX), (MAX, -MAX - 1), (1, -MAX - 1)]) == 1


def test_ids_equal_modulo_p_always_share_a_colour(spark, params):
    pairs = [(1, 8192), (8192, 16383), (1, 16383)]
    assert count(spark, pairs) == 1
    runs = coloring.color_estimate_runs(edges_of(spark, pairs), graphs_of(spark), params, 4, 5).collect()
    assert {r.estimate for r in runs} == {16}


def test_no_one_colour_edge_gives_zero(spark):
    p = spark.createDataFrame([(0, PRIME, 1, 0, 1, 0)], "hash_id int, p bigint, a bigint, b bigint, sign_a bigint, sign_b bigint")
    got = coloring.triangle_estimate_colors(edges_of(spark, [(0, 1)]), graphs_of(spark), p, 2).collect()
    assert got[0].estimate == 0


def test_hub_with_forced_salting(spark):
    pairs = [(0, i) for i in range(1, 2001)] + [(1, 2)]
    policy = SkewPolicy(min_chunk=10, max_hot=1000)
    oriented = triangles.orient(graph.simple_graph(edges_of(spark, pairs)), policy=policy)
    assert oriented.hot.count() >= 1
    longest = oriented.edges.groupBy("graph_id", "a").count().agg(F.max("count")).collect()[0][0]
    assert longest <= 2
    assert count(spark, pairs, policy=policy) == 1


@pytest.mark.parametrize("block", [1, 2, 5, 100])
def test_lists_are_expanded_in_blocks(spark, block):
    pairs = list(itertools.combinations(range(12), 2)) + [(0, 50), (50, 51)]
    oriented = triangles.orient(graph.simple_graph(edges_of(spark, pairs)))
    found = triangles.triangle_totals(triangles.closures(oriented, block=block), ["graph_id"]).collect()
    assert [r.triangles for r in found] == [220]


def test_one_colour_rows_of_triples_equal_colour_classes(spark, params):
    rng = random.Random(5)
    pairs = [(rng.randint(0, 40), rng.randint(0, 40)) for _ in range(400)]
    e = edges_of(spark, pairs)
    by_colour = {(r.color): r.triangles for r in coloring.triangles_by_color(e, params, 3, 0).collect()}
    triples = coloring.triangles_by_color_triple(e, params, 3, 0).where("c0 = c1 and c1 = c2").collect()
    assert {r.c0: r.triangles for r in triples} == by_colour
    replicated = coloring.color_triple_edges(e, params, 3, 0)
    per_edge = replicated.groupBy("u", "v").agg(F.count("*").alias("n"), F.countDistinct("c0", "c1", "c2").alias("k"))
    assert per_edge.where("n != 3 or k != 3").count() == 0


def neighbour_lists(df):
    """How often the plan of ``df`` gathers the neighbours of vertices."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("collect_list(struct(r")


def test_estimates_beside_the_exact_count_find_triangles_once(spark, params):
    e = edges_of(spark, [(1, 2), (2, 3), (1, 3)])
    assert neighbour_lists(triangles.triangle_count(e, graphs_of(spark))) > 0
    assert neighbour_lists(graph_jobs.single_graph_estimates(e.drop("graph_id"), params, 2, 3, 9)) == 0


def test_accuracy_sweep_finds_triangles_once(spark, params):
    e = edges_of(spark, [(1, 2), (2, 3), (1, 3)])
    assert neighbour_lists(graph_jobs.accuracy_sweep_from(e, graphs_of(spark), params, [1, 2], 3, 9)) == 0


def test_plans_stay_in_the_jvm(spark, params):
    e = edges_of(spark, [(1, 2), (2, 3), (1, 3)])
    for df in (triangles.triangle_count(e, graphs_of(spark)), coloring.triangle_count_colored(e, graphs_of(spark), params, 3)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_stored_orientation_gathers_neighbours_once(spark):
    e = edges_of(spark, list(itertools.combinations(range(6), 2)))
    found = triangles.closures(triangles.stored_orientation(e))
    assert neighbour_lists(found) == 0 and found.agg(F.sum(F.size("common"))).first()[0] == 20
    assert neighbour_lists(triangles.triangle_list(e, keep=store_columns)) == 0
