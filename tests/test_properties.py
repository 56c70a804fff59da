"""Property tests on small random inputs."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trisketch.functions.hashing import PRIME
from trisketch.operators import coloring, sketch, triangles
from trisketch.sources.edge_lines import read_edge_lines

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
vertex = st.integers(min_value=-6, max_value=6) | st.sampled_from([9223372036854775807, -9223372036854775808, 8191, 16382])
edge_lists = st.lists(st.tuples(vertex | st.none(), vertex), min_size=0, max_size=40)


def brute_force(pairs):
    adj = {}
    for s, d in pairs:
        if s is None or d is None or s == d:
            continue
        adj.setdefault(s, set()).add(d)
        adj.setdefault(d, set()).add(s)
    return sum(1 for x, y, z in itertools.combinations(sorted(adj), 3) if y in adj[x] and z in adj[x] and z in adj[y])


@pytest.fixture(scope="module")
def params(spark):
    rows = [(0, PRIME, 17, 5, 3, 1), (1, PRIME, 4000, 77, 9, 2)]
    return spark.createDataFrame(rows, "hash_id int, p bigint, a bigint, b bigint, sign_a bigint, sign_b bigint")


@SETTINGS
@given(pairs=edge_lists, colors=st.integers(min_value=1, max_value=4))
def test_exact_counts_agree_with_brute_force(spark, params, pairs, colors):
    edges = spark.createDataFrame([(1, s, d) for s, d in pairs], "graph_id int, src bigint, dst bigint")
    graphs = spark.createDataFrame([(1,)], "graph_id int")
    want = brute_force(pairs)
    assert triangles.triangle_count(edges, graphs).collect()[0].triangles == want
    assert coloring.triangle_count_colored(edges, graphs, params, colors, 1).collect()[0].triangles == want


@SETTINGS
@given(a=st.lists(st.integers(-50, 50), max_size=30), b=st.lists(st.integers(-50, 50), max_size=30))
def test_sketch_of_a_union_is_the_sum(spark, params, a, b):
    def items(values):
        return spark.createDataFrame([(1, v) for v in values], "port int, item bigint")

    def cells(df):
        return {(r.row, r.col): r.counter for r in df.collect() if r.counter != 0}

    whole = sketch.count_sketch(items(a + b), params, -20, 40, 2, 8)
    parts = sketch.merge_sketches(sketch.count_sketch(items(a), params, -20, 40, 2, 8).unionByName(
        sketch.count_sketch(items(b), params, -20, 40, 2, 8)))
    assert cells(whole) == cells(parts)


def test_fail_mode_stops_on_a_malformed_line(spark):
    # Made-up edge-file lines; the third one is malformed.
    lines = spark.createDataFrame([(1, 1, "1,2"), (2, 1, "2,3"), (3, 1, "2;3")], "line_id bigint, graph_id int, value string")
    assert read_edge_lines(lines).count() == 2
    with pytest.raises(Exception, match="malformed edge line 3"):
        read_edge_lines(lines, mode="fail").collect()
