"""Item-stream lines to typed items, each line once, with malformed lines set aside.

Input rows carry ``line_id, port, arrived_at, value``; a redelivered batch
repeats rows with the same ``line_id``, identical in every column. Items are
the distinct well-formed lines, tagged with their port and one-second batch
(``arrived_at`` truncated to the second, UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.parsing import item_line_fields


def batch_start(arrived_at="arrived_at"):
    return F.date_trunc("second", F.col(arrived_at)).alias("batch_start")


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``port, line_id, batch_start, value, item, reason``."""
    return parse_distinct_lines(lines.select("line_id", "port", "arrived_at", "value").dropDuplicates(["line_id"]))


def parse_distinct_lines(lines: DataFrame, keep=()) -> DataFrame:
    """Parse lines of which each id occurs once; ``keep`` names further columns to carry along."""
    fields = item_line_fields(F.col("value"))
    return lines.select(
        F.col("port").cast("int").alias("port"),
        "line_id",
        batch_start(),
        "value",
        fields["item"].alias("item"),
        fields["reason"].alias("reason"),
        *keep,
    )


def read_item_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct well-formed line: ``port, line_id, batch_start, item``.

    Copies of a line are equal, so they are parsed first and only the parsed
    numbers are compared and shuffled, never the text.
    """
    parsed = parse_distinct_lines(lines).where(F.col("item").isNotNull())
    first = [F.first(c).alias(c) for c in ("port", "batch_start", "item")]
    return parsed.groupBy("line_id").agg(*first).select("port", "line_id", "batch_start", "item")


def item_line_quarantine(lines: DataFrame) -> DataFrame:
    """One row per distinct malformed line, value unchanged, with the reason."""
    return parse_item_lines(lines).where(F.col("reason").isNotNull()).select(
        "port", "line_id", "batch_start", "value", "reason"
    )


def item_batches(lines: DataFrame) -> DataFrame:
    """Rows, distinct lines, redeliveries, items and malformed lines per port and second."""
    keyed = lines.select(F.col("port").cast("int").alias("port"), batch_start(), "line_id", "value")
    per_line = keyed.groupBy("port", "batch_start", "line_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("value").alias("value")
    )
    item = item_line_fields(F.col("value"))["item"]
    return (
        per_line.groupBy("port", "batch_start")
        .agg(
            F.sum("_copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count(item).alias("n_items"),
        )
        .select(
            "port",
            "batch_start",
            "n_rows",
            "n_lines",
            (F.col("n_rows") - F.col("n_lines")).alias("n_redelivered"),
            "n_items",
            (F.col("n_lines") - F.col("n_items")).alias("n_malformed"),
        )
    )
