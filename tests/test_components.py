"""Connected pieces of graphs, against a plain search."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from trisketch.operators import components
from trisketch.operators.components import component_report
from trisketch.plans.line_jobs import edge_text_triangle_job
from trisketch.sources.workspace import store_columns


def plain_report(rows):
    """(graph, component, vertices, edges, triangles) by walking each graph."""
    near: dict[tuple, set] = {}
    for g, s, d in rows:
        if None not in (s, d) and s != d:
            near.setdefault((g, s), set()).add(d)
            near.setdefault((g, d), set()).add(s)
    found, seen = [], set()
    for g, v in sorted(near):
        if (g, v) in seen:
            continue
        piece, todo = {v}, [v]
        while todo:
            for n in near[g, todo.pop()] - piece:
                piece.add(n)
                todo.append(n)
        seen |= {(g, n) for n in piece}
        edges = [(x, y) for x in piece for y in near[g, x] if x < y]
        closed = sum(len([z for z in near[g, x] & near[g, y] if z > y]) for x, y in edges)
        found.append((g, v, len(piece), len(edges), closed))
    return sorted(found)


def test_components_match_a_plain_search(spark):
    rng = random.Random(5)
    top = 9223372036854775807
    rows = [(1, rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(75)]
    rows += [(2, i, i + 1) for i in range(40)]  # a long path
    rows += [(2, x, y) for x, y in itertools.combinations((top, top - 1, -top - 1), 2)] + [(2, top, top - 1)]
    rows += [(3, 7, 7), (3, None, 1), (3, 1, None)]  # no edge at all
    found = component_report(spark.createDataFrame(rows, "graph_id int, src bigint, dst bigint"))
    assert sorted(map(tuple, found.collect())) == plain_report(rows)


def test_edge_text_alone_and_in_its_folder(spark, tiny_dir, tmp_path):
    params = spark.read.parquet(f"{tiny_dir}/hash_params.parquet")
    (tmp_path / "a b+c.csv").write_bytes(b"1,2\r\n2,3,9\r3,1\n\nx,1\n1,2\n")
    (tmp_path / "empty.csv").write_bytes(b"")
    found = {r[0]: tuple(r)[1:] for r in edge_text_triangle_job(spark, str(tmp_path), params, colors=1, runs=2).collect()}
    assert found == {"a b+c.csv": (4, 2, 1, 2, 1, 1), "empty.csv": (0, 0, 1, 2, 0, 0)}
    alone = edge_text_triangle_job(spark, str(tmp_path / "a b+c.csv"), params, colors=1, runs=2).collect()
    assert [tuple(r) for r in alone] == [("a b+c.csv", *found["a b+c.csv"])]


def test_ids_that_are_hashes_of_others_stay_apart(spark):
    hashes = [r[0] for r in spark.range(6).select(F.xxhash64("id")).collect()]
    twice = [r[0] for r in spark.range(6).select(F.xxhash64(F.xxhash64("id"))).collect()]
    rows = [(1, x, y) for piece in (range(6), hashes, twice) for x, y in itertools.pairwise(piece)]
    found = component_report(spark.createDataFrame(rows, "graph_id int, src bigint, dst bigint"))
    assert sorted(map(tuple, found.collect())) == plain_report(rows)


def test_later_rounds_carry_few_links(spark, monkeypatch):
    stored = []

    def store(df):
        stored.append(store_columns(df))
        return stored[-1]

    monkeypatch.setattr(components, "store_columns", store)
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(1500)]
    labels = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert labels.count() == len({v for link in links if link[0] != link[1] for v in link})
    rows = [df.count() for df in stored if df.columns == ["a", "b"]]
    assert sum(rows[1:]) < rows[0]
