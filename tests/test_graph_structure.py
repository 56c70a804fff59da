"""Triangle updates, link suggestions, truss and core numbers against plain Python on small random graphs with a hub."""

from __future__ import annotations

import itertools
import random

import pytest
from trisketch.operators.suggestions import link_suggestions, shared_neighbours
from trisketch.operators.graph import simple_graph
from trisketch.plans.graph_store import read_graph_table, update_triangle_counts

SCHEMA = "graph_id int, src bigint, dst bigint"
TOP = 9223372036854775807


def random_rows(seed, graphs=2, vertices=24, rows=110):
    draw = random.Random(seed)
    out = [(g, draw.randint(-5, vertices), draw.randint(-5, vertices)) for g in range(graphs) for _ in range(rows)]
    out += [(0, 0, v) for v in range(1, vertices)]  # a hub
    return out + [(0, None, 1), (0, 1, None), (1, TOP, -TOP - 1), (1, -TOP - 1, 3), (1, 3, TOP)]


def neighbours(rows):
    near: dict[tuple, set] = {}
    for g, s, d in rows:
        if None not in (s, d) and s != d:
            near.setdefault((g, s), set()).add(d)
            near.setdefault((g, d), set()).add(s)
    return near


def plain_triangles(rows):
    near, found = neighbours(rows), {}
    for g, x in near:
        for y in near[g, x]:
            if y > x:
                found[g] = found.get(g, 0) + len([z for z in near[g, x] & near[g, y] if z > y])
    return found


def test_triangle_counts_follow_portions_in_any_order(spark, tmp_path):
    rows = random_rows(1)
    random.Random(2).shuffle(rows)
    portions = [rows[i::4] for i in range(4)]
    for name, order in {"a": [0, 1, 2, 3], "b": [3, 1, 0, 2]}.items():
        path, so_far = str(tmp_path / name), []
        for i in order:
            before = plain_triangles(so_far)
            edges_before = sum(map(len, neighbours(so_far).values())) // 2
            so_far += portions[i]
            got = {r["graph_id"]: r for r in update_triangle_counts(spark, path, spark.createDataFrame(portions[i], SCHEMA)).collect()}
            after = plain_triangles(so_far)
            assert {g: r["triangles_after"] for g, r in got.items()} == after
            assert all(r["triangles_before"] == before.get(g, 0) and r["triangles_added"] == after[g] - before.get(g, 0) for g, r in got.items())
            assert sum(r["n_new_edges"] for r in got.values()) == sum(map(len, neighbours(so_far).values())) // 2 - edges_before
        again = update_triangle_counts(spark, path, spark.createDataFrame([(g, d, s) for g, s, d in portions[0]], SCHEMA)).collect()
        assert all(r["n_new_edges"] == r["triangles_added"] == 0 and r["triangles_after"] == after[r["graph_id"]] for r in again)
        assert read_graph_table(spark, f"{path}/edges").count() == sum(map(len, neighbours(rows).values())) // 2
    assert update_triangle_counts(spark, str(tmp_path / "none"), spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_count_without_its_edges_does_not_hold(spark, tmp_path):
    path, rows = str(tmp_path / "store"), [(1, 1, 2), (1, 2, 3)]
    update_triangle_counts(spark, path, spark.createDataFrame(rows, SCHEMA))
    # As if the second merge had stopped between its count and its edges.
    spark.createDataFrame([(1, 9, 9)], "graph_id int, n_new_edges bigint, triangles_added bigint").write.parquet(f"{path}/triangles/merge=1")
    report = update_triangle_counts(spark, path, spark.createDataFrame([(1, 1, 3)], SCHEMA)).collect()
    assert [tuple(r) for r in report] == [(1, 1, 0, 1, 1)]


@pytest.mark.parametrize("least,block", [(1, 1024), (2, 1024), (2, 4), (4, 5)])
def test_suggestions_match_counting_all_pairs(spark, least, block):
    rows = random_rows(7)
    near, want = neighbours(rows), []
    for g, v in near:
        apart = [(-len(near[g, v] & near[g, s]), s) for h, s in near if h == g and s != v and s not in near[g, v]]
        want += [(g, v, s, -n, rank) for rank, (n, s) in enumerate(sorted(a for a in apart if -a[0] >= least)[:3], 1)]
    assert sorted(map(tuple, link_suggestions(spark.createDataFrame(rows, SCHEMA), 3, least, block).collect())) == sorted(want)


def test_a_star_alone_suggests_nothing(spark):
    star = spark.createDataFrame([(1, 0, i) for i in range(1, 3000)], SCHEMA)
    assert shared_neighbours(simple_graph(star), 2).count() == 0


def test_vertices_that_share_only_hubs_are_not_all_paired(spark):
    rows = [(1, hub, leaf) for hub in (1, 2) for leaf in range(10, 2010)] + [(1, 10, 11), (1, 10, 12)]
    simple = simple_graph(spark.createDataFrame(rows, SCHEMA))
    assert shared_neighbours(simple, 2).count() < 100_000
    got = link_suggestions(spark.createDataFrame(rows, SCHEMA), 3, 2).where("vertex in (2, 10, 2009)").collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, 2000, 1), (1, 10, 13, 2, 1), (1, 10, 14, 2, 2), (1, 10, 15, 2, 3),
                                       (1, 2009, 10, 2, 1), (1, 2009, 11, 2, 2), (1, 2009, 12, 2, 3)]


def plain_truss(rows):
    near, found = neighbours(rows), {}
    edges = {(g, u, v) for (g, u), others in near.items() for v in others if u < v}
    k = 2
    while edges:
        found |= {e: k for e in edges}
        k += 1
        while weak := {(g, u, v) for g, u, v in edges if len(near[g, u] & near[g, v]) < k - 2}:
            edges -= weak
            for g, u, v in weak:
                near[g, u].discard(v)
                near[g, v].discard(u)
    return found


def plain_cores(rows):
    near, found, k = neighbours(rows), {}, 1
    while near:
        found |= {v: k for v in near}
        k += 1
        while weak := {v for v, others in near.items() if len(others) < k}:
            near = {v: {w for w in others if (v[0], w) not in weak} for v, others in near.items() if v not in weak}
    return found
