"""Edge-list text lines to typed edges, with malformed lines set aside.

Input rows carry ``line_id, graph_id, value`` (one line of a headerless edge
file). A line is an edge when its first two comma-separated fields are signed
64-bit integers; further fields are ignored. Every other line lands in the
quarantine with the first reason that applies, so the two outputs split the
input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.parsing import edge_line_fields

EDGE_MODES = ("drop", "fail")


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """All lines with ``src, dst, reason, n_fields`` (reason null when well formed)."""
    fields = edge_line_fields(F.col("value"))
    return lines.select("line_id", "graph_id", "value", *[c.alias(name) for name, c in fields.items()])


def read_edge_lines(lines: DataFrame, mode: str = "drop") -> DataFrame:
    """Well-formed lines as ``line_id, graph_id, src, dst``.

    ``mode="fail"`` raises inside the job on the first malformed line instead of
    skipping it.
    """
    if mode not in EDGE_MODES:
        raise ValueError(f"mode must be one of {EDGE_MODES}")
    parsed = parse_edge_lines(lines)
    if mode == "fail":
        parsed = parsed.where(
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("malformed edge line "), F.col("line_id").cast("string"), F.lit(": "), F.col("reason"))),
            ).isNull()
        )
    return parsed.where(F.col("reason").isNull()).select(
        "line_id", F.col("graph_id").cast("int").alias("graph_id"), "src", "dst"
    )


def edge_line_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines with their value unchanged and the reason."""
    return parse_edge_lines(lines).where(F.col("reason").isNotNull()).select(
        "line_id", F.col("graph_id").cast("int").alias("graph_id"), "value", "reason"
    )


def edge_file_summary(lines: DataFrame, graphs: DataFrame) -> DataFrame:
    """Per graph: lines, valid lines, set-aside lines by reason, valid lines with extra fields."""
    parsed = parse_edge_lines(lines)
    valid = F.col("reason").isNull()
    counts = parsed.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(f"n_{r}") for r in ("blank", "one_field", "out_of_range", "not_integer")],
        F.count(F.when(valid & (F.col("n_fields") > 2), 1)).alias("n_extra_fields"),
    )
    cols = ["n_lines", "n_valid", "n_blank", "n_one_field", "n_out_of_range", "n_not_integer", "n_extra_fields"]
    return graphs.select("graph_id").join(counts, "graph_id", "left").fillna({c: 0 for c in cols}).select("graph_id", *cols)


def read_edge_text(spark: SparkSession, path: str, graph_id: int) -> DataFrame:
    """Lines of a headerless edge text file as ``line_id, graph_id, value``.

    ``line_id`` is the line's position in the file: the text source keeps each
    file's lines in order within a partition, and ``zipWithIndex``-style
    numbering is derived from partition sizes.
    """
    text = spark.read.text(path)
    numbered = text.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
        "value",
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna({"_off": 0})
    return numbered.join(F.broadcast(offsets), "_part").select(
        (F.col("_off") + F.col("_mid") - (F.col("_part").cast("bigint") * F.lit(1 << 33))).alias("line_id"),
        F.lit(graph_id).cast("int").alias("graph_id"),
        "value",
    )


def _edge_file(path: Column) -> Column:
    """A file's name without its folder; the parts that Spark writes into one folder count as one file of its name."""
    return F.regexp_extract(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), r"([^/]+?)(/part-[^/]*)?$", 1)


def read_edge_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Headerless edge text files in ``path``, one file or a folder: ``(file_name)`` of each, and ``(file_name, value)`` of every line.

    Lines end at LF, CR LF or CR. Empty files are listed too; a missing path is an error.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    # Scans skip empty files, so the names come from the listing that Spark made for the scan.
    listed = spark.createDataFrame([(p,) for p in text.inputFiles()], "path string")
    return (listed.select(_edge_file(F.col("path")).alias("file_name")).distinct(),
            text.select(_edge_file(F.col("_metadata.file_path")).alias("file_name"), "value"))
