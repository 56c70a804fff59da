"""Read item lines until every watched port is full, then end.

A port's batches are accepted in order of time until it has the threshold of
items (see :func:`trisketch.operators.frequency.accepted_batches`). Files can
bring lines in any order, so a full port is not settled yet: an older line that
is still to be read would push out the last accepted batch. The stream therefore
ends only when no unread file holds a line as old as its port's last accepted batch.
That search is filtered by arrival time, which skips most files by their statistics.

The state is one row per accepted batch. Refused batches can be forgotten:
more lines can only raise the number of items before them.
"""

from __future__ import annotations

import os
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators.frequency import items_before
from trisketch.sources.item_lines import batch_start
from trisketch.streaming.batch_store import BatchStore
from trisketch.streaming.item_stream import ITEM_LINE_SCHEMA, first_deliveries, read_item_line_stream

ACCEPTED_SCHEMA = "port INT, batch_start TIMESTAMP, n_items BIGINT"
FILE_SCHEMA = "file STRING"


class ThresholdReader:
    """Reads the files of ``lines_path`` as a stream; its state in ``state_dir`` lets a later run go on.

    ``ports`` are the ports to watch. By default these are all ports of the
    files, which takes one pass over their port column.
    """

    def __init__(self, spark: SparkSession, lines_path: str, state_dir: str, threshold: int, ports=None):
        if threshold is None or threshold < 1:
            raise ValueError("threshold must be at least 1")
        self.spark, self.lines_path, self.state_dir, self.threshold = spark, lines_path, state_dir, threshold
        self.store = BatchStore(spark, state_dir)
        self.store.keep_settings(spark.createDataFrame([(threshold,)], "threshold BIGINT"))
        self.watched = self._lines().select(F.col("port").cast("int").alias("port")).distinct() if ports is None else \
            spark.createDataFrame([(int(p),) for p in dict.fromkeys(ports)], "port INT")
        self._settled = Event()

    def _lines(self) -> DataFrame:
        return self.spark.read.schema(ITEM_LINE_SCHEMA).parquet(self.lines_path)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        lines = first_deliveries(self.store, batch, batch_id)
        arrived = lines.where(F.col("reason").isNull()).groupBy("port", "batch_start").agg(F.count(F.lit(1)).alias("n_items"))
        counts = self.store.after("accepted", batch_id - 1, ACCEPTED_SCHEMA).unionByName(arrived).groupBy("port", "batch_start").agg(F.sum("n_items").alias("n_items"))
        accepted = items_before(counts, "batch_start").where(F.col("n_before") < self.threshold)
        self.store.write("accepted", batch_id, accepted.select("port", "batch_start", "n_items"))
        self.store.write("files", batch_id, batch.select("file").distinct())
        self.store.commit(batch_id)
        lines.unpersist()
        if self.is_settled():
            self._settled.set()

    def report(self) -> DataFrame:
        """Per watched port the accepted batches and their items, and where it reached the threshold if it did."""
        accepted = self.store.latest("accepted", ACCEPTED_SCHEMA).groupBy("port").agg(
            F.count(F.lit(1)).alias("n_batches"), F.sum("n_items").alias("n_items"), F.max("batch_start").alias("_last"))
        out = self.watched.join(accepted, "port", "left").fillna({"n_batches": 0, "n_items": 0})
        reached = F.col("n_items") >= self.threshold
        return out.select("port", F.lit(self.threshold).cast("bigint").alias("threshold"), "n_batches", "n_items",
                          reached.alias("reached"), F.when(reached, F.col("_last")).alias("reached_at"))

    def all_full(self) -> bool:
        """Whether every watched port has reached the threshold."""
        return self.report().where(~F.col("reached")).isEmpty()

    def is_settled(self) -> bool:
        """Whether every watched port is full and nothing unread can change the report."""
        if not self.all_full():
            return False
        reached = self.report().select("port", "reached_at")
        latest = reached.agg(F.max("reached_at")).first()[0]
        if latest is None:  # no port to watch
            return True
        early = self._lines().where(F.col("arrived_at") < F.lit(latest) + F.expr("interval 1 second")).select(
            F.col("port").cast("int").alias("port"), batch_start(), F.col("_metadata.file_path").alias("file"))
        unread = early.join(self.store.committed("files", FILE_SCHEMA), "file", "left_anti")
        return unread.join(reached, "port").where(F.col("batch_start") <= F.col("reached_at")).isEmpty()

    def run(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read on until the report is settled or the input ends, and return the report."""
        if not self.is_settled():
            self._settled.clear()
            lines = read_item_line_stream(self.spark, self.lines_path, max_files_per_trigger=max_files_per_trigger)
            query = (
                lines.select("*", F.col("_metadata.file_path").alias("file")).writeStream.trigger(availableNow=True)
                .option("checkpointLocation", os.path.join(self.state_dir, "checkpoint")).foreachBatch(self._process).start()
            )
            while query.isActive and not self._settled.wait(0.2):
                pass
            # A micro-batch that is cut off here is not committed, so a later run repeats it.
            query.stop()
            if not self._settled.is_set():
                query.awaitTermination()  # raises what made it fail
        return self.report()
