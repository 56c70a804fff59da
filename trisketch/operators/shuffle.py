"""Seeded random order with dense positions, repeatable whatever the partitioning.

Each row's place is decided by md5 of the seed and the row's content, so the
order depends only on the seed and the multiset of rows. Positions 0..n-1 are
assigned without a global single-partition window:

1. identical rows are merged into one row with a count (partial aggregation,
   so a row repeated a billion times is one row after the map side);
2. the hash's top bits split rows into buckets; bucket totals are a small table
   whose running sum gives each bucket's first position;
3. inside a bucket a running sum of counts gives each distinct row's first
   position;
4. a row with count n expands back into n consecutive positions; counts above
   ``chunk`` are first cut into chunks that are spread over tasks, so no single
   task rebuilds a hot row's copies.

Identical rows are interchangeable, so the rows found at each position are the
same for any input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BITS = 60


def row_key(seed: int, columns: list[str]) -> Column:
    """A 60-bit hash of the seed and the row's values (nulls kept distinct from text)."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in columns]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, KEY_BITS // 4), 16, 10).cast("bigint")


def seeded_positions(df: DataFrame, seed: int, columns: list[str], group=(), bucket_bits: int = 16,
                     chunk: int = 1_000_000) -> DataFrame:
    """Every row of ``df`` once, with ``position`` numbering rows 0..n-1 per group in seeded order."""
    group = list(group)
    if not 0 <= bucket_bits <= 30:
        raise ValueError("bucket_bits must be in 0..30")
    if chunk < 1:
        raise ValueError("chunk must be at least 1")
    content = [c for c in columns if c not in group]
    counted = (
        df.groupBy(*group, *content)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_key", row_key(seed, [*group, *content]))
        .withColumn("_bucket", F.shiftright(F.col("_key"), KEY_BITS - bucket_bits).cast("int"))
    )
    bucket_order = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy("_bucket")
    bucket_starts = (
        counted.groupBy(*group, "_bucket")
        .agg(F.sum("_n").alias("_bucket_n"))
        .withColumn("_bucket_start", F.coalesce(F.sum("_bucket_n").over(bucket_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("_bucket_n")
    )
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy("_key", *content).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        counted.withColumn("_within", F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)))
        .join(bucket_starts, [*group, "_bucket"])
        .select(*group, *content, "_n", (F.col("_bucket_start") + F.col("_within")).cast("bigint").alias("_start"))
    )
    small = starts.where(F.col("_n") <= chunk)
    large = (
        starts.where(F.col("_n") > chunk)
        .withColumn("_c", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_n") / chunk).cast("bigint") - 1)))
        .select(
            *group, *content,
            F.least(F.lit(chunk).cast("bigint"), F.col("_n") - F.col("_c") * chunk).alias("_n"),
            (F.col("_start") + F.col("_c") * chunk).alias("_start"),
        )
        .repartition("_start")
    )
    expanded = small.unionByName(large).select(
        *group, *content, F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col("_n") - 1)).alias("position")
    )
    return expanded.select("position", *[c for c in df.columns if c in group or c in content])


def write_ordered_text(df: DataFrame, value: Column, path: str, order=("position",), partition_by=None,
                       mode: str = "errorifexists") -> None:
    """Write one text line per row in ``order``; range partitioning keeps file order = row order."""
    ordered = df.select(*(partition_by or []), *order, value.alias("value")).orderBy(*(partition_by or []), *order)
    writer = ordered.select(*(partition_by or []), "value").write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def shuffle_rows(df: DataFrame, seed: int, columns=None, path: str | None = None) -> DataFrame:
    """All rows, repeats and nulls kept, with a dense seeded ``position``; optionally written as text."""
    columns = list(columns or df.columns)
    out = seeded_positions(df, seed, columns)
    if path is not None:
        line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
        write_ordered_text(out, line, path)
    return out
