"""Streaming jobs over recorded item lines, or edges, replayed as a file stream.

Each job reads ``<folder>/item_lines.parquet`` or ``edges.parquet``, one file or a folder of parts,
with ``readStream``, runs to the end of the available input (``availableNow``) with a checkpoint in a fresh
folder under the session's checkpoint folder (or ``state_dir``), and returns
the resulting table. Pointing ``state_dir`` at an earlier run's folder resumes
that run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trisketch.plans import defaults as d
from trisketch.sources.tables import load_table
from trisketch.sources.workspace import fresh_dir
from trisketch.streaming.heavy_hitters import heavy_hitters_of_files
from trisketch.streaming.ingest import ingest_item_files
from trisketch.streaming.item_stream import read_item_line_stream
from trisketch.streaming.monitor import FrequencyMonitor
from trisketch.streaming.sketch_stream import run_item_line_sketch
from trisketch.streaming.sliding_moment import sliding_moment_of_files
from trisketch.streaming.triangle_stream import triangles_of_files
from trisketch.streaming.until_threshold import ThresholdReader


def item_line_files(folder: str) -> str:
    """The stored item-line table as a pattern, which a file stream reads both as one file and as a folder of parts."""
    return os.path.join(folder, "item_lines.parque[t]")


def ingest_item_stream(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Append each well-formed item line once to an item table; malformed lines to a quarantine."""
    state = state_dir or fresh_dir(spark, "item-ingest")
    return ingest_item_files(spark, item_line_files(folder), state)


def streaming_count_sketch(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT,
                           depth: int = d.DEPTH, width: int = d.WIDTH, state_dir: str | None = None) -> DataFrame:
    """Each port's Count Sketch kept current over the stream, state bounded by D x W cells."""
    state = state_dir or fresh_dir(spark, "sketch-stream")
    params = load_table(spark, folder, "hash_params")
    return run_item_line_sketch(spark, item_line_files(folder), params, left, right, depth, width, state)


def run_monitor(spark: SparkSession, folder: str, left: int, right: int, depth: int, width: int, threshold: int,
                state_dir: str | None = None) -> FrequencyMonitor:
    state = state_dir or fresh_dir(spark, "frequency-monitor")
    monitor = FrequencyMonitor(spark, state, load_table(spark, folder, "hash_params"), left, right, depth, width, threshold)
    monitor.start(read_item_line_stream(spark, item_line_files(folder))).awaitTermination()
    return monitor


def stream_frequency_monitor(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT,
                             depth: int = d.DEPTH, width: int = d.WIDTH, threshold: int = d.THRESHOLD,
                             state_dir: str | None = None) -> DataFrame:
    """Accepted batches, items and in-range items per port after the stream has been processed."""
    return run_monitor(spark, folder, left, right, depth, width, threshold, state_dir).summary()


def stream_statistics_job(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT,
                          depth: int = d.DEPTH, width: int = d.WIDTH, k: int = d.TOP_K, threshold: int = d.THRESHOLD,
                          state_dir: str | None = None) -> DataFrame:
    """The stream program end to end: exact and sketched statistics per port over the accepted batches.

    The per-port top-K listing (true and estimated frequency, relative error) is
    written beside the state as ``top_k``, malformed lines as ``quarantine``.
    """
    state = state_dir or fresh_dir(spark, "frequency-monitor")
    monitor = run_monitor(spark, folder, left, right, depth, width, threshold, state)
    final = monitor.final_run(store=True)
    monitor.top_k_listing(k, final).write.mode("overwrite").parquet(os.path.join(state, "top_k"))
    return monitor.report(k, final)


def stream_until_threshold(spark: SparkSession, folder: str, threshold: int = d.REPORT_THRESHOLD, ports=None,
                           max_files_per_trigger: int = d.FILES_PER_TRIGGER, state_dir: str | None = None) -> DataFrame:
    """Read item lines until every watched port is full and settled; reports where each port stopped."""
    state = state_dir or fresh_dir(spark, "until-threshold")
    return ThresholdReader(spark, item_line_files(folder), state, threshold, ports).run(max_files_per_trigger)


def stream_heavy_hitters(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, phi: float = d.STREAM_PHI,
                         state_dir: str | None = None) -> DataFrame:
    """Each port's frequent items, found without keeping a list of items."""
    state = state_dir or fresh_dir(spark, "heavy-hitters")
    return heavy_hitters_of_files(spark, item_line_files(folder), state, left, right, phi)


def sliding_second_moment(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, depth: int = d.DEPTH, width: int = d.WIDTH,
                          window: int = d.WINDOW_SECONDS, step: int = d.STEP_SECONDS, state_dir: str | None = None) -> DataFrame:
    """Exact and sketched second moment per port in sliding windows of sending time."""
    state = state_dir or fresh_dir(spark, "sliding-moment")
    return sliding_moment_of_files(spark, item_line_files(folder), load_table(spark, folder, "hash_params"), state, left, right, depth, width, window, step)


def stream_triangle_estimate(spark: SparkSession, folder: str, max_edges: int = d.HELD_EDGES, seed: int = d.SEED,
                             state_dir: str | None = None) -> DataFrame:
    """Each graph's triangles estimated while its edges arrive, with at most ``max_edges`` of them held."""
    state = state_dir or fresh_dir(spark, "triangle-stream")
    edges = os.path.join(folder, "edges.parque[t]")
    return triangles_of_files(spark, edges, load_table(spark, folder, "graphs"), state, max_edges, seed, d.FILES_PER_TRIGGER)
