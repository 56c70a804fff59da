"""Batch jobs over the recorded item stream (``item_lines``) and the sketch hash rows.

Items are the distinct well-formed lines of ``item_lines``, per port. SQL statements
of each job's result are in :mod:`trisketch.plans.stream_sql`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators import frequency as freq
from trisketch.operators import overlap, sketch, trends
from trisketch.plans import defaults as d
from trisketch.sources import item_lines as items_src
from trisketch.sources.tables import load_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "item_lines")


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return items_src.read_item_lines(_lines(spark, folder))


def _params(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "hash_params")


def read_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct well-formed lines as items with port and one-second batch."""
    return _items(spark, folder)


def item_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct malformed lines with the reason."""
    return items_src.item_line_quarantine(_lines(spark, folder))


def item_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, lines, redeliveries, items and malformed lines per port and second."""
    return items_src.item_batches(_lines(spark, folder))


def stream_length(spark: SparkSession, folder: str) -> DataFrame:
    """Items per port before the range filter."""
    return freq.stream_length(_items(spark, folder))


def accepted_batches(spark: SparkSession, folder: str, threshold: int = d.REPORT_THRESHOLD) -> DataFrame:
    """Batches each port accepts before the item threshold is reached."""
    return freq.accepted_batches(_items(spark, folder), threshold)


def items_in_range(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT) -> DataFrame:
    """Items inside the closed range."""
    return freq.items_in_range(_items(spark, folder), left, right).select("port", "line_id", "item")


def item_frequencies(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT) -> DataFrame:
    """Exact frequency of every in-range item per port."""
    return freq.item_frequencies(_items(spark, folder), left, right)


def distinct_items(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT) -> DataFrame:
    """Exact distinct in-range items per port."""
    return freq.distinct_items(_items(spark, folder), left, right)


def second_moment(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT) -> DataFrame:
    """Exact normalised second moment per port."""
    return freq.second_moment(_items(spark, folder), left, right)


def top_k_items(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, k: int = d.TOP_K) -> DataFrame:
    """In-range items with the K largest true frequencies, ties included."""
    return freq.top_k_items(_items(spark, folder), left, right, k)


def frequency_spectrum(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT) -> DataFrame:
    """Distinct items per frequency value."""
    return freq.frequency_spectrum(_items(spark, folder), left, right)


def item_hashes(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, depth: int = d.DEPTH,
                width: int = d.WIDTH) -> DataFrame:
    """Sketch column and sign of every distinct in-range item per row."""
    return sketch.item_hashes(_items(spark, folder), _params(spark, folder), left, right, depth, width)


def count_sketch(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, depth: int = d.DEPTH,
                 width: int = d.WIDTH) -> DataFrame:
    """Per-port Count Sketch cells."""
    return sketch.count_sketch(_items(spark, folder), _params(spark, folder), left, right, depth, width)


def merged_count_sketch(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, depth: int = d.DEPTH,
                        width: int = d.WIDTH) -> DataFrame:
    """One sketch for all ports, merged cell by cell."""
    return sketch.merge_sketches(count_sketch(spark, folder, left, right, depth, width))


def sketch_estimates(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, depth: int = d.DEPTH,
                     width: int = d.WIDTH) -> DataFrame:
    """Sketch estimate of every distinct in-range item."""
    return sketch.sketch_estimates(_items(spark, folder), _params(spark, folder), left, right, depth, width)


def second_moment_estimate(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, depth: int = d.DEPTH,
                           width: int = d.WIDTH) -> DataFrame:
    """Sketch estimate of the normalised second moment per port."""
    return sketch.second_moment_estimate(_items(spark, folder), _params(spark, folder), left, right, depth, width)


def top_k_errors(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, depth: int = d.DEPTH,
                 width: int = d.WIDTH, k: int = d.TOP_K) -> DataFrame:
    """Top-K items with true and estimated frequency and relative error."""
    return sketch.top_k_errors(_items(spark, folder), _params(spark, folder), left, right, depth, width, k)


def frequency_report(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, depth: int = d.DEPTH,
                     width: int = d.WIDTH, k: int = d.TOP_K) -> DataFrame:
    """The stream program's per-port summary over all items."""
    return sketch.frequency_report(_items(spark, folder), _params(spark, folder), left, right, depth, width, k)


def sketch_heavy_hitters(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, depth: int = d.DEPTH,
                         width: int = d.WIDTH, phi: float = d.PHI) -> DataFrame:
    """In-range items whose estimate reaches phi * n."""
    return sketch.sketch_heavy_hitters(_items(spark, folder), _params(spark, folder), left, right, depth, width, phi)


def sketch_top_k_items(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, depth: int = d.DEPTH,
                       width: int = d.WIDTH, k: int = d.TOP_K) -> DataFrame:
    """The K items with the largest sketch estimates, ties included."""
    return sketch.sketch_top_k_items(_items(spark, folder), _params(spark, folder), left, right, depth, width, k)


def sketch_error_all_items(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, depth: int = d.DEPTH,
                           width: int = d.WIDTH) -> DataFrame:
    """Sketch error over all distinct in-range items."""
    return sketch.sketch_error_all_items(_items(spark, folder), _params(spark, folder), left, right, depth, width)


def sketch_accuracy_sweep(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, k: int = d.TOP_K,
                          shapes=d.SWEEP_SHAPES) -> DataFrame:
    """Top-K error and F2 estimate for several sketch shapes."""
    return sketch.sketch_accuracy_sweep(_items(spark, folder), _params(spark, folder), left, right, k, shapes)


def _as_one_stream(items: DataFrame) -> DataFrame:
    return items.withColumn("stream", F.lit(0))


def single_stream_report(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int,
                         k: int) -> DataFrame:
    """The stream summary of one unnamed stream of ``item`` rows, as a single row."""
    report = sketch.frequency_report(_as_one_stream(items), hash_params, left, right, depth, width, k, by=["stream"])
    return report.drop("stream")


def single_stream_accepted_batches(items: DataFrame, threshold: int, batch_col: str = "batch") -> DataFrame:
    """Whole batches of one stream accepted until the item threshold, in batch order."""
    return freq.accepted_batches(items, threshold, batch_col, by=())


def single_stream_sketch(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int) -> DataFrame:
    """The Count Sketch cells of one unnamed stream."""
    return sketch.count_sketch(_as_one_stream(items), hash_params, left, right, depth, width, by=["stream"]).drop("stream")


def hourly_trending_items(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, depth: int = d.DEPTH,
                          width: int = d.WIDTH, k: int = d.TOP_K) -> DataFrame:
    """Per port and hour the items whose frequency changed most since the hour before, with the sketched change."""
    return trends.trending_items(_items(spark, folder), _params(spark, folder), left, right, depth, width, k)


def port_overlap(spark: SparkSession, folder: str, left: int = d.LEFT, right: int = d.RIGHT, depth: int = d.DEPTH, width: int = d.WIDTH) -> DataFrame:
    """For every two ports how much their frequencies overlap, exactly and from their sketches."""
    return overlap.port_overlap(_items(spark, folder), _params(spark, folder), left, right, depth, width)
