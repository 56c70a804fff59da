"""Stream length, in-range count, exact frequencies and sketch advanced over the same batches.

Batches are one port's lines sharing an arrival second. A batch is accepted
while the port's items in earlier batches number fewer than the threshold, so
the last accepted batch may overshoot and every later one is refused. Lines of
one second can arrive in several micro-batches, so each micro-batch stores its
deltas keyed by ``(port, batch_start)``:

1. read the per-second counts so far (the previous micro-batch's running
   snapshot); per port, the first batch whose items before it already reach
   the threshold is refused for good (more data can only raise that count), so
   lines from it onwards are skipped;
2. write this micro-batch's count, frequency and sketch deltas and the new
   running snapshot to its own folders, overwriting a previous attempt;
3. write the commit row last.

The final tables sum the committed deltas of the accepted batches only. The
settings (range, D, W, hash rows, threshold) are stored with the state and a
restart with other settings is refused.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import modular_hash, sign_hash
from trisketch.operators.frequency import check_range, items_before
from trisketch.operators.sketch import SketchRun, check_shape, sketch_rows
from trisketch.sources.tables import stored_table
from trisketch.sources.workspace import materialize
from trisketch.streaming.batch_store import BatchStore
from trisketch.streaming.item_stream import first_deliveries

COUNT_SCHEMA = "port INT, batch_start TIMESTAMP, n_items BIGINT, n_in_range BIGINT"
FREQ_SCHEMA = "port INT, batch_start TIMESTAMP, item BIGINT, freq BIGINT"
QUARANTINE_SCHEMA = "port INT, line_id BIGINT, batch_start TIMESTAMP, value STRING, reason STRING"
CELL_SCHEMA = "port INT, batch_start TIMESTAMP, row INT, col INT, counter BIGINT"


class FrequencyMonitor:
    """Threshold-aware exact and sketched statistics kept in a folder of committed deltas."""

    def __init__(self, spark: SparkSession, state_dir: str, hash_params: DataFrame, left: int, right: int, depth: int,
                 width: int, threshold: int):
        check_range(left, right)
        check_shape(depth, width)
        if threshold is None or threshold < 1:
            raise ValueError("threshold must be at least 1")
        self.spark = spark
        self.state_dir = state_dir
        self.store = BatchStore(spark, state_dir)
        self.left, self.right, self.depth, self.width, self.threshold = left, right, depth, width, threshold
        self.rows = sketch_rows(hash_params, [(depth, width)])
        self.store.keep_settings(self._settings())

    def _settings(self) -> DataFrame:
        return (
            self.rows.select("row", "hp", "ca", "cb", "sa", "sb")
            .withColumn("left_end", F.lit(self.left).cast("bigint"))
            .withColumn("right_end", F.lit(self.right).cast("bigint"))
            .withColumn("depth", F.lit(self.depth))
            .withColumn("width", F.lit(self.width))
            .withColumn("threshold", F.lit(self.threshold).cast("bigint"))
        )

    def _totals_after(self, batch_id: int) -> DataFrame | None:
        """Cumulative per-(port, second) counts after a committed micro-batch, if stored."""
        if batch_id < 0 or not self.store.is_committed(batch_id):
            return None
        return stored_table(self.spark, os.path.join(self.store.path("totals"), f"batch_id={batch_id}"))

    def _totals_before(self, batch_id: int) -> DataFrame:
        """Counts of all micro-batches before ``batch_id``: the previous snapshot, else the committed deltas."""
        previous = self._totals_after(batch_id - 1)
        if previous is not None:
            return previous.select("port", "batch_start", "n_items", "n_in_range")
        return (
            self.store.committed("counts", COUNT_SCHEMA)
            .groupBy("port", "batch_start")
            .agg(F.sum("n_items").alias("n_items"), F.sum("n_in_range").alias("n_in_range"))
        )

    def _refused_from(self, totals: DataFrame) -> DataFrame:
        """Per port, the first batch that the counts so far already refuse."""
        before = items_before(totals.select("port", "batch_start", "n_items"), "batch_start")
        return before.where(F.col("n_before") >= self.threshold).groupBy("port").agg(F.min("batch_start").alias("_refused_from"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        batch = first_deliveries(self.store, batch, batch_id)
        malformed = batch.where(F.col("reason").isNotNull())
        self.store.write("quarantine", batch_id, malformed.select("port", "line_id", "batch_start", "value", "reason"))
        totals = self._totals_before(batch_id).persist()
        items = (
            batch.where(F.col("reason").isNull())
            .select("port", "batch_start", "item")
            .join(F.broadcast(self._refused_from(totals)), "port", "left")
            .where(F.col("_refused_from").isNull() | (F.col("batch_start") < F.col("_refused_from")))
            .drop("_refused_from")
            .persist()
        )
        in_range = F.col("item").between(F.lit(self.left), F.lit(self.right))
        counts = items.groupBy("port", "batch_start").agg(
            F.count(F.lit(1)).alias("n_items"), F.count(F.when(in_range, 1)).alias("n_in_range")
        )
        freqs = items.where(in_range).groupBy("port", "batch_start", "item").agg(F.count(F.lit(1)).alias("freq"))
        cells = (
            freqs.crossJoin(self.rows)
            .select(
                "port", "batch_start", "row",
                modular_hash(F.col("item"), F.col("ca"), F.col("cb"), F.col("width"), F.col("hp")).alias("col"),
                (sign_hash(F.col("item"), F.col("sa"), F.col("sb"), F.col("hp")).cast("bigint") * F.col("freq")).alias("_s"),
            )
            .groupBy("port", "batch_start", "row", "col")
            .agg(F.sum("_s").alias("counter"))
        )
        self.store.write("counts", batch_id, counts)
        self.store.write("freqs", batch_id, freqs)
        self.store.write("cells", batch_id, cells)
        # Running snapshot of the counts, so the next micro-batch reads one folder, not every delta.
        snapshot = (
            totals.unionByName(counts.select("port", "batch_start", "n_items", "n_in_range"))
            .groupBy("port", "batch_start")
            .agg(F.sum("n_items").cast("bigint").alias("n_items"), F.sum("n_in_range").cast("bigint").alias("n_in_range"))
        )
        self.store.write("totals", batch_id, snapshot)
        self.store.commit(batch_id)
        items.unpersist()
        batch.unpersist()
        totals.unpersist()

    def start(self, lines: DataFrame, available_now: bool = True):
        writer = (
            lines.writeStream.option("checkpointLocation", os.path.join(self.state_dir, "checkpoint"))
            .foreachBatch(self.process)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
        return writer.start()

    def all_full(self) -> bool:
        """Whether every port seen so far has reached the threshold, so that the caller may stop the stream."""
        counts = self.store.committed("counts", COUNT_SCHEMA).groupBy("port").agg(F.sum("n_items").alias("n"))
        ports, full = counts.agg(F.count(F.lit(1)), F.count_if(F.col("n") >= self.threshold)).first()
        return 0 < ports == full

    def quarantine(self) -> DataFrame:
        """Malformed lines, value unchanged, with the reason."""
        return self.store.committed("quarantine", QUARANTINE_SCHEMA)

    # Final tables over the accepted batches.

    def accepted(self) -> DataFrame:
        counts = self.store.committed("counts", COUNT_SCHEMA).groupBy("port", "batch_start").agg(
            F.sum("n_items").alias("n_items"), F.sum("n_in_range").alias("n_in_range")
        )
        return items_before(counts, "batch_start").where(F.col("n_before") < self.threshold)

    def summary(self) -> DataFrame:
        """Per port: accepted batches, their items and in-range items."""
        return self.accepted().groupBy("port").agg(
            F.count(F.lit(1)).alias("n_batches"),
            F.sum("n_items").cast("bigint").alias("n_items"),
            F.sum("n_in_range").cast("bigint").alias("n_in_range"),
        )

    def frequencies(self) -> DataFrame:
        keys = self.accepted().select("port", "batch_start")
        return (
            self.store.committed("freqs", FREQ_SCHEMA).join(keys, ["port", "batch_start"], "left_semi")
            .groupBy("port", "item").agg(F.sum("freq").cast("bigint").alias("freq"))
        )

    def sketch(self) -> DataFrame:
        keys = self.accepted().select("port", "batch_start")
        return (
            self.store.committed("cells", CELL_SCHEMA).join(keys, ["port", "batch_start"], "left_semi")
            .groupBy("port", "row", "col").agg(F.sum("counter").cast("bigint").alias("counter"))
        )

    def final_run(self, store: bool = False) -> SketchRun:
        """Frequencies, sketch and lengths over the accepted batches; ``store`` checkpoints them once."""
        lengths = self.summary().select("port", "n_items", F.col("n_in_range").alias("n"))
        cells = self.sketch().withColumn("depth", F.lit(self.depth)).withColumn("width", F.lit(self.width))
        freqs = self.frequencies()
        if store:
            lengths, cells, freqs = materialize(lengths), materialize(cells), materialize(freqs)
        return SketchRun(freqs, lengths, self.rows, by=["port"], cells=cells)

    def report(self, k: int, run: SketchRun | None = None) -> DataFrame:
        """The stream program's per-port summary over the accepted batches."""
        return (run or self.final_run()).report(k).drop("depth", "width")

    def top_k_listing(self, k: int, run: SketchRun | None = None) -> DataFrame:
        """The top-K items of each port with true and estimated frequency, most frequent first."""
        return (
            (run or self.final_run()).top_k_errors(k).drop("depth", "width")
            .orderBy("port", F.col("freq").desc(), "item")
        )
