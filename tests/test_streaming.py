"""Streaming jobs: the same results however the input is cut, after restarts and redeliveries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trisketch.operators import frequency as freq
from trisketch.plans import stream_jobs
from trisketch.sources.item_lines import read_item_lines
from trisketch.streaming.ingest import ingest_item_files
from trisketch.streaming.item_stream import read_item_line_stream
from trisketch.streaming.monitor import FrequencyMonitor
from trisketch.streaming.sketch_stream import run_item_line_sketch

L, R, D, W = -1000, 1_000_000_000, 3, 32


@pytest.fixture(scope="module")
def lines(spark, tiny_dir):
    return spark.read.parquet(f"{tiny_dir}/item_lines.parquet").select("line_id", "port", "arrived_at", "sent_at", "value")


def stream_input(tmp_path, name):
    path = tmp_path / name
    path.mkdir()
    return str(path)


def _copy_parts(spark, lines, folder, parts, n_parts=4, redeliver=False):
    """Put the lines of each part (line_id mod n_parts) into the stream folder as one Parquet file."""
    for part in parts:
        chunk = lines.where(F.pmod(F.col("line_id"), F.lit(n_parts)) == part)
        if redeliver:
            chunk = chunk.unionByName(chunk)
        out = os.path.join(os.path.dirname(folder), "staging", f"{os.path.basename(folder)}{part}{'r' if redeliver else ''}")
        chunk.coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                os.replace(os.path.join(out, name), os.path.join(folder, f"part{part}{'r' if redeliver else ''}.parquet"))


def test_items_can_be_compared_with_another_table(spark, lines):
    items, some = read_item_lines(lines), read_item_lines(lines.where("port = 40001"))
    assert items.exceptAll(some).count() == items.count() - some.count() and some.exceptAll(items).count() == 0


def test_ingest_survives_restart_and_redelivery(spark, lines, tmp_path):
    folder = stream_input(tmp_path, "in")
    state = str(tmp_path / "state")
    _copy_parts(spark, lines, folder, [0, 1])
    ingest_item_files(spark, folder, state, max_files_per_trigger=1)
    _copy_parts(spark, lines, folder, [2, 3])
    _copy_parts(spark, lines, folder, [1], redeliver=True)
    table = ingest_item_files(spark, folder, state, max_files_per_trigger=2)
    want = read_item_lines(lines)
    assert table.count() == want.count()
    assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0


def test_sketch_stream_equals_batch_sketch(spark, lines, tmp_path, tiny_dir):
    params = spark.read.parquet(f"{tiny_dir}/hash_params.parquet")
    folder = stream_input(tmp_path, "in")
    state = str(tmp_path / "state")
    _copy_parts(spark, lines, folder, [0, 2])
    run_item_line_sketch(spark, folder, params, L, R, D, W, state, max_files_per_trigger=1)
    _copy_parts(spark, lines, folder, [1, 3])
    _copy_parts(spark, lines, folder, [3], redeliver=True)
    got = run_item_line_sketch(spark, folder, params, L, R, D, W, state, max_files_per_trigger=1)
    want = stream_jobs.count_sketch(spark, tiny_dir, L, R, D, W)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("threshold", [300, 10_000_000])
def test_monitor_matches_batch_acceptance(spark, lines, tmp_path, tiny_dir, threshold):
    params = spark.read.parquet(f"{tiny_dir}/hash_params.parquet")
    folder = stream_input(tmp_path, "in")
    state = str(tmp_path / "state")
    _copy_parts(spark, lines, folder, [3, 1])
    monitor = FrequencyMonitor(spark, state, params, L, R, D, W, threshold)
    monitor.start(read_item_line_stream(spark, folder, max_files_per_trigger=1)).awaitTermination()
    _copy_parts(spark, lines, folder, [0, 2])
    _copy_parts(spark, lines, folder, [1], redeliver=True)
    monitor = FrequencyMonitor(spark, state, params, L, R, D, W, threshold)
    monitor.start(read_item_line_stream(spark, folder, max_files_per_trigger=1)).awaitTermination()

    items = read_item_lines(lines)
    accepted = freq.accepted_batches(items, threshold)
    kept = freq.accepted_items(items, threshold)
    want_summary = accepted.groupBy("port").agg(F.count("*").alias("n_batches"), F.sum("n_items").cast("bigint").alias("n_items"))
    got_summary = monitor.summary().select("port", "n_batches", "n_items")
    assert sorted(got_summary.collect()) == sorted(want_summary.collect())
    want_freqs = freq.item_frequencies(kept, L, R)
    assert monitor.frequencies().exceptAll(want_freqs).count() == 0 and want_freqs.exceptAll(monitor.frequencies()).count() == 0
    want_cells = stream_jobs.sketch.count_sketch(kept, params, L, R, D, W)
    assert monitor.sketch().exceptAll(want_cells).count() == 0 and want_cells.exceptAll(monitor.sketch()).count() == 0
    if threshold > 1_000_000:
        report = monitor.report(5)
        want = stream_jobs.sketch.frequency_report(items, params, L, R, D, W, 5)
        # Averages of doubles depend on the order of summing in their last digit.
        got_errors, want_errors = (dict(r.select("port", "avg_rel_error").collect()) for r in (report, want))
        assert got_errors == pytest.approx(want_errors, rel=1e-12)
        assert sorted(report.drop("avg_rel_error").collect()) == sorted(want.drop("avg_rel_error").collect())


def test_old_lines_and_late_redeliveries_count_once(spark, lines, tmp_path):
    folder, state = stream_input(tmp_path, "in"), str(tmp_path / "state")
    _copy_parts(spark, lines, folder, [0])
    ingest_item_files(spark, folder, state)
    old = lines.where("line_id % 4 = 1").withColumn("arrived_at", F.expr("arrived_at - interval 11 hours"))
    new = lines.where("line_id % 4 = 2").withColumn("arrived_at", F.expr("arrived_at + interval 30 hours"))
    _copy_parts(spark, new, folder, [2])
    ingest_item_files(spark, folder, state)
    _copy_parts(spark, old, folder, [1])
    _copy_parts(spark, lines, folder, [0], redeliver=True)
    got = ingest_item_files(spark, folder, state)
    want = read_item_lines(lines.where("line_id % 4 = 0").unionByName(old).unionByName(new))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_jobs_read_a_table_of_several_parts(spark, lines, tmp_path, tiny_dir):
    from trisketch.streaming import jobs

    lines.repartition(3).write.parquet(str(tmp_path / "item_lines.parquet"))
    spark.read.parquet(f"{tiny_dir}/hash_params.parquet").write.parquet(str(tmp_path / "hash_params.parquet"))
    want = read_item_lines(lines)
    assert jobs.ingest_item_stream(spark, str(tmp_path)).exceptAll(want).count() == 0
    assert jobs.ingest_item_stream(spark, str(tmp_path)).count() == want.count()
    got = jobs.streaming_count_sketch(spark, str(tmp_path), L, R, D, W)
    assert got.exceptAll(stream_jobs.count_sketch(spark, tiny_dir, L, R, D, W)).count() == 0 and got.count() > 0
    monitor = jobs.run_monitor(spark, str(tmp_path), L, R, D, W, 100)
    bad = stream_jobs.item_line_quarantine(spark, tiny_dir)
    assert monitor.all_full() and monitor.quarantine().exceptAll(bad).count() == 0 and monitor.quarantine().count() == bad.count()


def test_monitor_refuses_other_settings(spark, tmp_path, tiny_dir):
    params = spark.read.parquet(f"{tiny_dir}/hash_params.parquet")
    state = str(tmp_path / "state")
    FrequencyMonitor(spark, state, params, L, R, D, W, 100)
    FrequencyMonitor(spark, state, params, L, R, D, W, 100)
    with pytest.raises(ValueError):
        FrequencyMonitor(spark, state, params, L, R, D, W + 1, 100)


def test_statistics_job_writes_top_k_listing(spark, tiny_dir, tmp_path):
    from trisketch.streaming.jobs import stream_statistics_job

    state = str(tmp_path / "state")
    report = stream_statistics_job(spark, tiny_dir, L, R, D, W, 5, state_dir=state)
    listing = spark.read.parquet(os.path.join(state, "top_k"))
    want = stream_jobs.top_k_errors(spark, tiny_dir, L, R, D, W, 5)
    assert listing.exceptAll(want).count() == 0 and want.exceptAll(listing).count() == 0
    assert report.count() == stream_jobs.frequency_report(spark, tiny_dir, L, R, D, W, 5).count()
