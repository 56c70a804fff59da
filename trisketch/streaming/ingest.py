"""Append each well-formed item line once to an item table, malformed ones to a quarantine.

Each micro-batch keeps the lines that no earlier one held (see
:mod:`trisketch.streaming.item_stream`), writes its items and its quarantined
lines to its own folders and commits. A stop and restart
resumes from the checkpoint, and a micro-batch run twice overwrites its own
folders, so the table ends with one row per well-formed line id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.streaming.batch_store import BatchStore
from trisketch.streaming.item_stream import first_deliveries, read_item_line_stream

ITEM_SCHEMA = "port INT, line_id BIGINT, batch_start TIMESTAMP, item BIGINT"
QUARANTINE_SCHEMA = "port INT, line_id BIGINT, batch_start TIMESTAMP, value STRING, reason STRING"


def _ingest_batch(store: BatchStore):
    def process(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            return
        batch = first_deliveries(store, batch, batch_id)
        store.write("items", batch_id, batch.where(F.col("reason").isNull()).select("port", "line_id", "batch_start", "item"))
        store.write("quarantine", batch_id, batch.where(F.col("reason").isNotNull()).select("port", "line_id", "batch_start", "value", "reason"))
        store.commit(batch_id)
        batch.unpersist()

    return process


def start_ingest(lines: DataFrame, state_dir: str, available_now: bool = True):
    """Start ingesting a stream of item lines into ``state_dir``."""
    store = BatchStore(lines.sparkSession, state_dir)
    writer = (
        lines.writeStream.option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .foreachBatch(_ingest_batch(store))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def ingested_items(spark: SparkSession, state_dir: str) -> DataFrame:
    return BatchStore(spark, state_dir).committed("items", ITEM_SCHEMA).select("port", "line_id", "batch_start", "item")


def ingested_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return BatchStore(spark, state_dir).committed("quarantine", QUARANTINE_SCHEMA).select(
        "port", "line_id", "batch_start", "value", "reason"
    )


def ingest_item_files(spark: SparkSession, lines_path: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every item-line file in ``lines_path`` and return the item table."""
    lines = read_item_line_stream(spark, lines_path, max_files_per_trigger=max_files_per_trigger)
    query = start_ingest(lines, state_dir)
    query.awaitTermination()
    return ingested_items(spark, state_dir)
