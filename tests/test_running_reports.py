"""Reports that a running stream keeps: the same however the lines are cut into files and whatever is delivered twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from trisketch.operators import frequency as freq
from trisketch.operators.graph import simple_graph
from trisketch.operators.triangles import triangle_count
from trisketch.plans import stream_sql as sql
from trisketch.sources.item_lines import read_item_lines
from trisketch.streaming import jobs
from trisketch.streaming.heavy_hitters import HeavyHitters, heavy_hitters_of_files, shifts
from trisketch.streaming.sliding_moment import SlidingMoment, sliding_moment_of_files
from trisketch.streaming.triangle_stream import TriangleStream, triangles_of_files
from trisketch.streaming.until_threshold import ThresholdReader

COLUMNS = ["line_id", "port", "arrived_at", "sent_at", "value"]


@pytest.fixture(scope="module")
def lines(spark, tiny_dir):
    return spark.read.parquet(f"{tiny_dir}/item_lines.parquet").select(*COLUMNS)


def add_file(df, folder, name):
    """Put the rows into the stream folder as one Parquet file."""
    staged = os.path.join(os.path.dirname(folder), "staged", name)
    df.coalesce(1).write.parquet(staged)
    os.makedirs(folder, exist_ok=True)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.replace(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def by_time(lines, n):
    """The lines in ``n`` portions, oldest first."""
    seconds = F.unix_timestamp("arrived_at")
    low, high = lines.agg(F.min(seconds), F.max(seconds)).first()
    portion = F.least(F.lit(n - 1), F.floor((seconds - low) * n / (high - low)))
    return [lines.where(portion == i) for i in range(n)]


def expected(lines, threshold, ports):
    accepted = freq.accepted_batches(read_item_lines(lines), threshold).collect()
    want = {}
    for port in ports:
        mine = [r for r in accepted if r["port"] == port]
        n = sum(r["n_items"] for r in mine)
        want[port] = (threshold, len(mine), n, n >= threshold, max(r["batch_start"] for r in mine) if n >= threshold else None)
    return want


def found(report):
    return {r["port"]: tuple(r)[1:] for r in report.collect()}


def test_stream_ends_once_nothing_unread_matters(spark, lines, tmp_path):
    folder, state, ports = str(tmp_path / "in"), str(tmp_path / "state"), [40001, 40002, 40003, 40004]
    portions = by_time(lines, 12)
    for i, portion in enumerate(portions):
        add_file(portion, folder, f"p{i:02}")
    reader = ThresholdReader(spark, folder, state, 40)
    assert not reader.all_full()
    assert found(reader.run(max_files_per_trigger=1)) == expected(lines, 40, ports) and reader.all_full()
    files_read = spark.read.parquet(f"{state}/files").count()
    assert files_read < 12
    assert found(ThresholdReader(spark, folder, state, 40).run(max_files_per_trigger=1)) == expected(lines, 40, ports)
    assert spark.read.parquet(f"{state}/files").count() == files_read
    # Older lines than any so far arrive last: the settled stream goes on and takes them in.
    older = lines.where("line_id % 5 = 0").withColumn("arrived_at", F.expr("arrived_at - interval 9 hours")).withColumn("line_id", -F.col("line_id") - 1)
    add_file(older, folder, "late")
    assert found(ThresholdReader(spark, folder, state, 40).run(max_files_per_trigger=2)) == expected(lines.unionByName(older), 40, ports)


def test_stream_that_never_fills_reads_everything(spark, lines, tmp_path):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    newest, oldest = by_time(lines, 2)[::-1]
    add_file(newest, folder, "a")
    first = ThresholdReader(spark, folder, state, 10**9, ports=[40001, 7]).run()
    assert found(first) == expected(newest, 10**9, [40001, 7])
    add_file(oldest.unionByName(newest.limit(50)), folder, "b")
    again = ThresholdReader(spark, folder, state, 10**9, ports=[40001, 7])
    assert found(again.run()) == expected(lines, 10**9, [40001, 7]) and not again.all_full()
    with pytest.raises(ValueError):
        ThresholdReader(spark, folder, state, 5)


def test_heavy_hitters_keep_their_bounds_after_a_restart(spark, lines, tmp_path, tiny_dir):
    folder, state, left, right, phi = str(tmp_path / "in"), str(tmp_path / "state"), -1000, 1_000_000_000, 0.02
    add_file(lines.where("line_id % 2 = 0"), folder, "a")
    heavy_hitters_of_files(spark, folder, state, left, right, phi)
    add_file(lines.where("line_id % 3 < 2"), folder, "b")
    add_file(lines.where("line_id % 6 != 1"), folder, "c")
    got = heavy_hitters_of_files(spark, folder, state, left, right, phi, max_files_per_trigger=1).collect()
    items = read_item_lines(lines.where("line_id % 2 = 0 or line_id % 3 < 2 or line_id % 6 != 1"))
    counts = {(r["port"], r["item"]): r["freq"] for r in freq.item_frequencies(items, left, right).collect()}
    n = {r["port"]: r["n"] for r in freq.in_range_counts(items, left, right).collect()}
    listed = {(r["port"], r["item"]): r for r in got}
    assert {k for k, f in counts.items() if f >= phi * n[k[0]]} <= set(listed) and listed
    for key, r in listed.items():
        assert r["n"] == n[key[0]] and counts.get(key, 0) >= phi * n[key[0]] / 2 and abs(r["estimate"] - counts[key]) <= phi * n[key[0]] / 2
    at_once = jobs.heavy_hitters_of_files(spark, folder, str(tmp_path / "other"), left, right, phi).collect()
    assert sorted(at_once) == sorted(got)


def test_heavy_hitters_at_the_ends_of_the_number_range(spark, tmp_path):
    top = 2**63 - 1
    rows = [(i, 1, str([top, -top - 1, 5, 5 + 8191 * i][i % 4])) for i in range(4000)]
    made = spark.createDataFrame(rows, "line_id bigint, port int, value string").withColumn("arrived_at", F.timestamp_seconds(F.lit(0))).withColumn("sent_at", F.col("arrived_at"))
    add_file(made.select(*COLUMNS), str(tmp_path / "in"), "a")
    got = {r["item"]: r["n"] for r in heavy_hitters_of_files(spark, str(tmp_path / "in"), str(tmp_path / "state"), -top - 1, top, 0.1).collect()}
    assert got == {top: 4000, -top - 1: 4000, 5: 4000}
    assert shifts(3, 3) == [0] and shifts(0, 16) == [0] and shifts(-1000, 10**9)[0] == 28
    with pytest.raises(ValueError):
        HeavyHitters(spark, str(tmp_path / "x"), 0, 1, 0)


def test_reports_match_sql(spark, tiny_dir):
    assert_same(jobs.stream_until_threshold(spark, tiny_dir), tiny_dir, sql.STREAM_UNTIL_THRESHOLD_SQL)
    assert_same(jobs.sliding_second_moment(spark, tiny_dir), tiny_dir, sql.SLIDING_SECOND_MOMENT_SQL)


def test_sliding_windows_take_in_late_lines_once(spark, lines, tmp_path, tiny_dir):
    params = spark.read.parquet(f"{tiny_dir}/hash_params.parquet")
    folder, state, shape = str(tmp_path / "in"), str(tmp_path / "state"), (0, 10**6, 4, 16, 900, 300)
    for name, which in {"a": "line_id % 3 = 1", "b": "line_id % 3 != 1", "c": "line_id % 3 = 2"}.items():
        add_file(lines.where(which), folder, name)
        got = sliding_moment_of_files(spark, folder, params, state, *shape)
    want = sliding_moment_of_files(spark, os.path.join(tiny_dir, "item_lines.parque[t]"), params, str(tmp_path / "other"), *shape)
    assert got.exceptAll(want).count() == 0 and got.count() == want.count() > 0
    with pytest.raises(ValueError):
        SlidingMoment(spark, state, 0, 1, 900, 400)


def test_streamed_triangles_do_not_depend_on_order_or_cuts(spark, tiny_dir, tmp_path):
    edges = spark.read.parquet(f"{tiny_dir}/edges.parquet").select("graph_id", "src", "dst")
    graphs = spark.read.parquet(f"{tiny_dir}/graphs.parquet").select("graph_id").union(spark.createDataFrame([(99,)], "graph_id int"))
    exact = {r["graph_id"]: r["triangles"] for r in triangle_count(edges, graphs).collect()}
    simple = {r["graph_id"]: r["count"] for r in simple_graph(edges).groupBy("graph_id").count().collect()}
    raw = {r["graph_id"]: r["count"] for r in edges.dropna().groupBy("graph_id").count().collect()}
    held = max(simple.values()) // 3
    reports = []
    for name, order in {"a": F.col("src"), "b": F.xxhash64("dst", "src")}.items():
        folder, state = str(tmp_path / name / "in"), str(tmp_path / name / "state")
        portions = [edges.where(F.pmod(order, F.lit(3)) == i) for i in range(3)] + [edges.where("src is null")]
        for i, rows in enumerate(portions[:2]):
            add_file(rows, folder, f"part{i}")
        triangles_of_files(spark, folder, graphs, state, held, 1, 1)
        for i, rows in enumerate(portions[2:], 2):
            add_file(rows, folder, f"part{i}")
        reports.append(sorted(map(tuple, triangles_of_files(spark, folder, graphs, state, held, 1, 1).collect())))
    assert reports[0] == reports[1]
    for graph, n_edges, most, kept, estimate in reports[0]:
        assert n_edges == raw.get(graph, 0) and most == held and kept <= held
        if simple.get(graph, 0) <= held:
            assert kept == simple.get(graph, 0) and estimate == exact[graph]
    with pytest.raises(ValueError, match="built with other"):
        TriangleStream(spark, str(tmp_path / "a/state"), held + 1, 1)


def test_streamed_triangles_are_unbiased(spark, tmp_path):
    # In each of 40 graphs every two of 60 vertices are joined: 1,770 edges and 34,220 triangles.
    ids = spark.range(60)
    clique = ids.select(F.explode(F.sequence(F.lit(1), F.lit(40))).alias("graph_id"), F.col("id").alias("src")).crossJoin(ids.select(F.col("id").alias("dst")))
    add_file(clique, str(tmp_path / "in"), "all")
    found = triangles_of_files(spark, str(tmp_path / "in"), clique.select("graph_id").distinct(), str(tmp_path / "state"), 1000, 5).collect()
    assert len(found) == 40 and all(0 < r["n_kept"] <= 1000 for r in found)
    assert abs(sum(r["estimate"] for r in found) / 40 / 34220 - 1) < 0.1
