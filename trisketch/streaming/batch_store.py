"""Idempotent per-micro-batch outputs.

``foreachBatch`` may run a micro-batch again after a failure. Every output of
micro-batch N goes to its own folder ``<table>/batch_id=N`` written with
overwrite, so a rerun replaces rather than adds; a row in ``commits`` is
written last, and readers see only committed micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.sources.tables import stored_table


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def write(self, table: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path(table), f"batch_id={batch_id}"))

    def commit(self, batch_id: int) -> None:
        self.write("commits", batch_id, self.spark.createDataFrame([(int(batch_id),)], "committed_batch BIGINT"))

    def _read(self, table: str) -> DataFrame | None:
        return stored_table(self.spark, self.path(table))

    def commits(self) -> DataFrame | None:
        return self._read("commits")

    def is_committed(self, batch_id: int) -> bool:
        """Whether micro-batch ``batch_id`` committed; reads only that batch's commit folder."""
        marker = stored_table(self.spark, os.path.join(self.path("commits"), f"batch_id={batch_id}"))
        return marker is not None and not marker.isEmpty()

    def keep_settings(self, settings: DataFrame) -> None:
        """Store the settings of the first run; refuse a run with others, whose state would not fit."""
        path = self.path("settings")
        stored = stored_table(self.spark, path)
        if stored is None:
            settings.write.parquet(path)
            return
        stored = stored.select(*settings.columns)
        if not stored.exceptAll(settings).unionByName(settings.exceptAll(stored)).isEmpty():
            raise ValueError(f"the state in {self.root} was built with other range, sketch shape, hash rows or threshold")

    def after(self, table: str, batch_id: int, schema: str) -> DataFrame:
        """The state that micro-batch ``batch_id`` stored in ``table``; empty before the first one."""
        state = stored_table(self.spark, os.path.join(self.path(table), f"batch_id={batch_id}"), schema)
        return self.spark.createDataFrame([], schema) if state is None else state

    def latest(self, table: str, schema: str) -> DataFrame:
        """The state after the last committed micro-batch."""
        commits = self.commits()
        return self.after(table, -1 if commits is None else commits.agg(F.max("committed_batch")).first()[0], schema)

    def committed(self, table: str, schema: str) -> DataFrame:
        """Rows of ``table`` from committed micro-batches (empty with ``schema`` before the first)."""
        commits = self.commits()
        data = stored_table(self.spark, self.path(table), f"{schema}, batch_id BIGINT") if commits is not None else None
        if data is None:
            return self.spark.createDataFrame([], schema)
        return data.join(commits.select("batch_id"), "batch_id", "left_semi").drop("batch_id")
