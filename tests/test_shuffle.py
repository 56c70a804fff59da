"""Seeded shuffles: dense positions, whole multisets, repeatable order, no trace of input order."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from trisketch.operators.shuffle import seeded_positions, shuffle_rows
from trisketch.plans import line_jobs, stream_jobs


def test_shuffle_rows_keeps_every_row(spark, small_dir):
    edges = spark.read.parquet(f"{small_dir}/edges.parquet").select("graph_id", "src", "dst")
    out = line_jobs.shuffle_rows(spark, small_dir, seed=3)
    got = out.toPandas()
    assert sorted(got.position) == list(range(edges.count()))
    want = edges.toPandas()
    key = ["graph_id", "src", "dst"]
    assert (got[key].fillna(-1).sort_values(key).values == want.fillna(-1).sort_values(key).values).all()
    # Same seed and input in another order: the same rows at every position.
    again = shuffle_rows(edges.repartition(7).orderBy(F.rand(1)), 3, key).toPandas()
    a = got.sort_values("position")[key].fillna(-1).values
    b = again.sort_values("position")[key].fillna(-1).values
    assert (a == b).all()
    other = line_jobs.shuffle_rows(spark, small_dir, seed=4).toPandas().sort_values("position")[key].fillna(-1).values
    assert not (a == other).all()


def test_order_is_unrelated_to_input_order(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/edge_lines.parquet")
    out = line_jobs.shuffle_lines_to(lines, 11, None).toPandas()
    for _, part in out.groupby("graph_id"):
        if len(part) >= 1000:
            ranks_a = pd.Series(part.position.values).rank()
            ranks_b = pd.Series(part.line_id.values).rank()
            rho = ranks_a.corr(ranks_b)
            assert abs(rho) < 0.05


def test_hot_repeated_row_is_expanded_in_chunks(spark):
    # One row repeated 1,000 times among a few others; chunks of 64 copies.
    rows = [(1, 5, 6)] * 1000 + [(1, i, i + 1) for i in range(100, 150)] + [(2, None, 3)] * 3
    df = spark.createDataFrame(rows, "graph_id int, src bigint, dst bigint")
    out = seeded_positions(df, 9, ["graph_id", "src", "dst"], bucket_bits=2, chunk=64).toPandas()
    assert sorted(out.position) == list(range(len(rows)))
    assert (out[(out.src == 5) & (out.dst == 6)].shape[0]) == 1000
    assert out[out.src.isna()].shape[0] == 3


def test_item_scan_reads_only_needed_columns(spark, small_dir):
    plan = stream_jobs.read_item_lines(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "sent_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
