"""A Count Sketch kept current over a stream, with state bounded by the sketch size.

The streaming aggregation is keyed by ``(*by, row, col)``, so its state holds at
most D x W cells per group however many items pass. In complete output mode
every micro-batch rewrites the whole (small) sketch, which makes a replayed
micro-batch harmless; the checkpoint lets a stopped query resume where it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import modular_hash, sign_hash
from trisketch.operators.frequency import check_range
from trisketch.operators.sketch import sketch_rows
from trisketch.sources.tables import stored_table
from trisketch.streaming.batch_store import BatchStore
from trisketch.streaming.item_stream import first_deliveries, read_item_line_stream


def sketch_cell_updates(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int, by=("port",)) -> DataFrame:
    """Streaming (or batch) aggregation of in-range items into sketch cells ``*by, row, col, counter``."""
    check_range(left, right)
    rows = sketch_rows(hash_params, [(depth, width)])
    in_range = items.where(F.col("item").between(F.lit(left), F.lit(right)))
    hashed = in_range.crossJoin(rows).select(
        *by,
        "row",
        modular_hash(F.col("item"), F.col("ca"), F.col("cb"), F.col("width"), F.col("hp")).alias("col"),
        sign_hash(F.col("item"), F.col("sa"), F.col("sb"), F.col("hp")).alias("sign"),
    )
    return hashed.groupBy(*by, "row", "col").agg(F.sum(F.col("sign").cast("bigint")).alias("counter"))


def _overwrite_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_sketch_stream(cells: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None):
    """Start the streaming sketch query writing the current sketch to ``out_path``."""
    writer = (
        cells.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_to(out_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 second")
    return writer.start()


def run_item_line_sketch(spark: SparkSession, lines_path: str, hash_params: DataFrame, left: int, right: int, depth: int,
                         width: int, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every item-line file in ``lines_path`` into per-port sketch cells and return them.

    A sketch is linear: each micro-batch adds its cells to the sketch of the one
    before, so the state is D x W cells per port beside the stored line ids. A
    restart with another range, shape or hash rows is refused.
    """
    store, schema = BatchStore(spark, state_dir), "port INT, row INT, col INT, counter BIGINT"
    store.keep_settings(sketch_rows(hash_params, [(depth, width)]).withColumn("left_end", F.lit(left).cast("bigint")).withColumn("right_end", F.lit(right).cast("bigint")))

    def process(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            return
        lines = first_deliveries(store, batch, batch_id)
        items = lines.where(F.col("reason").isNull())
        before = stored_table(spark, os.path.join(store.path("sketch"), f"batch_id={batch_id - 1}"), schema)
        cells = sketch_cell_updates(items, hash_params, left, right, depth, width).select("port", "row", "col", "counter")
        if before is not None:
            cells = cells.unionByName(before).groupBy("port", "row", "col").agg(F.sum("counter").alias("counter"))
        store.write("sketch", batch_id, cells)
        store.commit(batch_id)
        lines.unpersist()

    lines = read_item_line_stream(spark, lines_path, max_files_per_trigger=max_files_per_trigger)
    lines.writeStream.option("checkpointLocation", os.path.join(state_dir, "checkpoint")).foreachBatch(process).trigger(availableNow=True).start().awaitTermination()
    commits = store.commits()
    if commits is None:
        return spark.createDataFrame([], schema)
    last = commits.agg(F.max("committed_batch")).first()[0]
    return spark.read.schema(schema).parquet(os.path.join(store.path("sketch"), f"batch_id={last}"))


def replay_item_files_sketch(spark: SparkSession, files: str, hash_params: DataFrame, left: int, right: int, depth: int,
                             width: int, state_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Sketch of items stored as text files, one integer per line, read as a stream of files."""
    lines = spark.readStream.format("text").option("maxFilesPerTrigger", max_files_per_trigger).load(files)
    items = lines.select(F.trim(F.col("value")).try_cast("bigint").alias("item")).where(F.col("item").isNotNull())
    cells = sketch_cell_updates(items, hash_params, left, right, depth, width, by=())
    out = os.path.join(state_dir, "sketch")
    query = start_sketch_stream(cells, out, os.path.join(state_dir, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(out).select(F.col("row").cast("int"), F.col("col").cast("int"), "counter")
