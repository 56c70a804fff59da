"""Frequent items found from sketches alone, while the stream runs.

An item is a number of 64 bits. Cutting off its last 4, 8, 12, ... bits gives
ever shorter prefixes, and a prefix is at least as frequent as every item under
it. For each length there is one table of counters, D rows of W cells; a prefix
adds one to a cell in every row. The smallest of its cells never falls short of
its frequency and exceeds it by little. So the search starts at the few
shortest prefixes and only looks under those that are frequent enough; at most
1 / phi of them can be, whatever the number of different items.

The hash takes in the whole prefix, so items that are equal modulo some number
do not meet more often than others.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators.frequency import check_range
from trisketch.streaming.batch_store import BatchStore
from trisketch.streaming.item_stream import first_deliveries, read_item_line_stream

CELL_SCHEMA = "port INT, shift INT, row INT, col INT, counter BIGINT"
STEP = 4
# Eight rows, each with 40 / phi cells: a cell collects phi / 40 of all items by chance, and one in twenty
# collects phi / 2 or more, so all eight do for fewer than one prefix in 10^10.
DEPTH = 8
CELLS_PER_SHARE = 40


def shifts(left: int, right: int) -> list[int]:
    """How many bits each level cuts off, most first: the first level has at most 2^STEP + 1 prefixes of the range."""
    top = 0
    while (right >> top) - (left >> top) > 1 << STEP:
        top += STEP
    return list(range(top, -1, -STEP))


def _cells(prefixes: DataFrame, width: int) -> DataFrame:
    """Rows with ``shift, prefix`` once per counter row, with the column they fall into."""
    rows = F.explode(F.sequence(F.lit(0), F.lit(DEPTH - 1))).alias("row")
    return prefixes.select("*", rows).withColumn("col", F.pmod(F.xxhash64("prefix", "shift", "row"), F.lit(width)).cast("int"))


class HeavyHitters:
    """Counters per port in ``state_dir``, advanced by every micro-batch; ``phi`` is the share of items that makes one frequent."""

    def __init__(self, spark: SparkSession, state_dir: str, left: int, right: int, phi: float):
        check_range(left, right)
        if phi is None or not 0 < phi <= 1:
            raise ValueError("phi must be in (0, 1]")
        self.spark, self.state_dir, self.left, self.right, self.phi = spark, state_dir, left, right, phi
        self.shifts, self.width = shifts(left, right), math.ceil(CELLS_PER_SHARE / phi)
        self.store = BatchStore(spark, state_dir)
        self.store.keep_settings(spark.createDataFrame([(left, right, phi)], "left_end BIGINT, right_end BIGINT, phi DOUBLE"))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        lines = first_deliveries(self.store, batch, batch_id)
        items = lines.where(F.col("reason").isNull() & F.col("item").between(self.left, self.right))
        # Copies within the micro-batch are added up first, so a hot item is hashed once.
        prefixes = items.groupBy("port", "item").agg(F.count(F.lit(1)).alias("n")).select(
            "port", "n", "item", F.explode(F.array(*map(F.lit, self.shifts))).alias("shift")).select("port", "n", "shift", F.expr("shiftright(item, shift)").alias("prefix"))
        added = _cells(prefixes, self.width).groupBy("port", "shift", "row", "col").agg(F.sum("n").alias("counter"))
        before = self.store.after("cells", batch_id - 1, CELL_SCHEMA)
        self.store.write("cells", batch_id, before.unionByName(added).groupBy("port", "shift", "row", "col").agg(F.sum("counter").alias("counter")))
        self.store.commit(batch_id)
        lines.unpersist()

    def run(self, lines: DataFrame) -> DataFrame:
        """Process what the stream ``lines`` has to offer and return the frequent items."""
        writer = lines.writeStream.option("checkpointLocation", os.path.join(self.state_dir, "checkpoint"))
        writer.foreachBatch(self._process).trigger(availableNow=True).start().awaitTermination()
        return self.frequent()

    def frequent(self) -> DataFrame:
        """``(port, item, n, estimate)``: every item that makes up at least ``phi`` of its port's n in-range items.

        Estimates are never too low. One that is listed without being frequent
        enough misses ``phi`` by less than half, but for a chance far below one in a million.
        """
        cells = self.store.latest("cells", CELL_SCHEMA)
        n = cells.where((F.col("shift") == 0) & (F.col("row") == 0)).groupBy("port").agg(F.sum("counter").alias("n"))
        first = self.shifts[0]
        found = n.select("port", "n", F.explode(F.sequence(F.lit(self.left >> first).cast("bigint"), F.lit(self.right >> first).cast("bigint"))).alias("prefix"))
        for shift in self.shifts:
            if shift != first:
                below = F.explode(F.sequence(F.lit(0), F.lit((1 << STEP) - 1)))
                found = found.select("port", "n", "prefix", below.alias("_low")).select("port", "n", (F.expr(f"shiftleft(prefix, {STEP})") + F.col("_low")).alias("prefix"))
            hashed = _cells(found.withColumn("shift", F.lit(shift)), self.width)
            # A cell that nothing reached rules its prefix out, so only prefixes with all their cells stay.
            found = (hashed.join(cells, ["port", "shift", "row", "col"]).groupBy("port", "n", "prefix")
                     .agg(F.min("counter").alias("estimate"), F.count(F.lit(1)).alias("_rows"))
                     .where((F.col("_rows") == DEPTH) & (F.col("estimate") >= F.lit(self.phi) * F.col("n"))))
        return found.where(F.col("prefix").between(self.left, self.right)).select("port", F.col("prefix").alias("item"), "n", F.col("estimate").cast("double").alias("estimate"))


def heavy_hitters_of_files(spark: SparkSession, lines_path: str, state_dir: str, left: int, right: int, phi: float,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The frequent items of all item-line files in ``lines_path``, read as a stream."""
    lines = read_item_line_stream(spark, lines_path, max_files_per_trigger=max_files_per_trigger)
    return HeavyHitters(spark, state_dir, left, right, phi).run(lines)
