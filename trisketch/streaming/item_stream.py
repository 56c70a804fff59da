"""Item lines as a stream: each ``line_id`` once, parsed, with malformed lines kept aside.

A redelivered batch repeats rows with the same ``line_id`` and ``arrived_at``,
however much later it comes, and a first delivery can be late too. So no line is
dropped for its age: the ids of every micro-batch are stored in a folder for each
hour of arrival, and the next ones are compared with those of the hours they
touch; other hours are neither listed nor read. That is exact, and the stream
itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.sources.item_lines import parse_distinct_lines
from trisketch.sources.tables import stored_table
from trisketch.streaming.batch_store import BatchStore

ITEM_LINE_SCHEMA = "line_id BIGINT, port INT, arrived_at TIMESTAMP, sent_at TIMESTAMP, value STRING"
LINE_ID_SCHEMA = "line_id BIGINT, hour BIGINT, batch_id BIGINT"


def read_item_line_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of item lines from the files in ``path``, a folder or a glob pattern of files and folders."""
    reader = spark.readStream.format(fmt).schema(ITEM_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def first_deliveries(store: BatchStore, batch: DataFrame, batch_id: int, keep=()) -> DataFrame:
    """Parsed lines of a micro-batch that no earlier one holds; their ids are stored with the micro-batch.

    Columns are ``port, line_id, batch_start, value, item, reason`` (reason null
    when well formed), the ``hour`` since 1970 and those of ``keep``. The result is cached; the caller
    commits the micro-batch and releases it.
    """
    hour = F.floor(F.unix_timestamp("arrived_at") / 3600).alias("hour")
    lines, root = batch.dropDuplicates(["line_id"]).select("*", hour), store.path("line_ids")
    hours = ",".join(f"hour={row[0]}" for row in batch.select(hour).distinct().collect())
    stored = stored_table(batch.sparkSession, f"{root}/{{{hours}}}", LINE_ID_SCHEMA, root) if hours else None
    if stored is not None:
        # Micro-batches run one after another, so what an earlier attempt of this one left has its own number.
        lines = lines.join(stored.where(F.col("batch_id") < batch_id), ["line_id", "hour"], "left_anti")
    parsed = parse_distinct_lines(lines, ["hour", *keep]).persist()
    ids = parsed.select("line_id", "hour", F.lit(batch_id).alias("batch_id"))
    ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch_id").parquet(root)
    return parsed
