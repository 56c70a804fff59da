"""Second moment of each port's items in sliding windows of sending time, lines of any age included.

Time is cut into panes as long as the step between windows. Every micro-batch
stores how often each item occurs in each pane, and a window is the sum of its
panes, so a late line only adds to its pane and nothing is dropped for its age.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators.frequency import check_range, sum_of_squares
from trisketch.operators.sketch import hashed_items, moment_estimates_from, sketch_cells, sketch_rows
from trisketch.streaming.batch_store import BatchStore
from trisketch.streaming.item_stream import first_deliveries, read_item_line_stream

PANE_SCHEMA = "port INT, pane BIGINT, item BIGINT, freq BIGINT"


class SlidingMoment:
    """Item counts per port and pane in ``state_dir``; ``window`` and ``step`` are in seconds."""

    def __init__(self, spark: SparkSession, state_dir: str, left: int, right: int, window: int, step: int):
        check_range(left, right)
        if step < 1 or window < step or window % step:
            raise ValueError("the window must be a whole multiple of the step")
        self.spark, self.state_dir, self.left, self.right, self.window, self.step = spark, state_dir, left, right, window, step
        self.store = BatchStore(spark, state_dir)
        self.store.keep_settings(spark.createDataFrame([(left, right, step)], "left_end BIGINT, right_end BIGINT, step BIGINT"))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        sent = batch.withColumn("sent", F.floor(F.unix_timestamp(F.coalesce("sent_at", "arrived_at")) / self.step))
        lines = first_deliveries(self.store, sent, batch_id, keep=["sent"])
        items = lines.where(F.col("reason").isNull() & F.col("item").between(self.left, self.right))
        self.store.write("panes", batch_id, items.groupBy("port", F.col("sent").alias("pane"), "item").agg(F.count(F.lit(1)).alias("freq")))
        self.store.commit(batch_id)
        lines.unpersist()

    def run(self, lines: DataFrame) -> None:
        """Process what the stream ``lines`` has to offer."""
        writer = lines.writeStream.option("checkpointLocation", os.path.join(self.state_dir, "checkpoint"))
        writer.foreachBatch(self._process).trigger(availableNow=True).start().awaitTermination()

    def report(self, hash_params: DataFrame, depth: int, width: int) -> DataFrame:
        """``(port, window_start, n, f2, f2_estimate)`` of every window that holds an in-range item."""
        panes = self.store.committed("panes", PANE_SCHEMA).groupBy("port", "pane", "item").agg(F.sum("freq").alias("freq"))
        by, rows = ["port", "window_start"], sketch_rows(hash_params, [(depth, width)])
        first = F.col("pane") - (self.window // self.step - 1)

        def in_windows(df: DataFrame) -> DataFrame:
            starts = F.explode(F.sequence(first, F.col("pane"))).alias("_start")
            return df.select("*", starts).withColumn("window_start", F.timestamp_seconds(F.col("_start") * self.step)).drop("_start", "pane")

        freqs = in_windows(panes).groupBy(*by, "item").agg(F.sum("freq").alias("freq"))
        n = freqs.groupBy(*by).agg(F.sum("freq").alias("n"))
        # Sketches add up like counts do, so each pane is hashed once and not once per window.
        pane_cells = sketch_cells(hashed_items(panes, rows), ["port", "pane"])
        cells = in_windows(pane_cells).groupBy(*by, "depth", "width", "row", "col").agg(F.sum("counter").alias("counter"))
        size = F.col("n").cast("double") * F.col("n").cast("double")
        return n.join(sum_of_squares(freqs, by), by).join(moment_estimates_from(cells, by), by).select(
            *by, "n", (F.col("sum_sq").cast("double") / size).alias("f2"), (F.coalesce("_median_sq", F.lit(0.0)) / size).alias("f2_estimate"))


def sliding_moment_of_files(spark: SparkSession, lines_path: str, hash_params: DataFrame, state_dir: str, left: int, right: int, depth: int,
                            width: int, window: int, step: int, max_files_per_trigger: int | None = None) -> DataFrame:
    """The report over all item-line files in ``lines_path``, read as a stream."""
    moment = SlidingMoment(spark, state_dir, left, right, window, step)
    moment.run(read_item_line_stream(spark, lines_path, max_files_per_trigger=max_files_per_trigger))
    return moment.report(hash_params, depth, width)
