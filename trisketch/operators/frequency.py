"""Exact statistics of the items of a stream that fall in a closed range.

Items are rows with an ``item BIGINT`` column plus grouping columns (``port``
by default; pass ``by=()`` for a single stream). Frequencies are partial
aggregates, so a hot item costs no more than a cold one; top-K ranks
the few distinct frequencies, not the items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PORT = ("port",)


def check_range(left: int, right: int):
    if left is None or right is None or left > right:
        raise ValueError(f"the range needs left <= right, got [{left}, {right}]")


def check_k(k: int):
    if k is None or k < 1:
        raise ValueError(f"K must be at least 1, got {k!r}")


def keys_present(items: DataFrame, by=PORT) -> DataFrame:
    """The groups (ports) holding at least one item, in range or not."""
    return items.select(*by).distinct()


def stream_length(items: DataFrame, by=PORT) -> DataFrame:
    """Items per group, before any range filter."""
    return items.groupBy(*by).agg(F.count(F.lit(1)).alias("n_items"))


def items_in_range(items: DataFrame, left: int, right: int) -> DataFrame:
    """Items with left <= item <= right, both ends included."""
    check_range(left, right)
    return items.where(F.col("item").between(F.lit(left), F.lit(right)))


def item_frequencies(items: DataFrame, left: int, right: int, by=PORT) -> DataFrame:
    """Exact count of every distinct in-range item per group."""
    return items_in_range(items, left, right).groupBy(*by, "item").agg(F.count(F.lit(1)).alias("freq"))


def in_range_counts(items: DataFrame, left: int, right: int, by=PORT) -> DataFrame:
    """n (in-range items) per group holding at least one item; 0 when none is in range."""
    check_range(left, right)
    counts = items.groupBy(*by).agg(F.count(F.when(F.col("item").between(F.lit(left), F.lit(right)), 1)).alias("n"))
    return counts


def distinct_items(items: DataFrame, left: int, right: int, by=PORT) -> DataFrame:
    """Exact number of distinct in-range items per group with at least one item."""
    counts = item_frequencies(items, left, right, by).groupBy(*by).agg(F.count(F.lit(1)).alias("n_distinct"))
    return keys_present(items, by).join(counts, list(by), "left").fillna({"n_distinct": 0})


def sum_of_squares(freqs: DataFrame, by=PORT) -> DataFrame:
    """Exact sum of squared frequencies per group, as DECIMAL(38,0)."""
    sq = F.col("freq").cast("decimal(38,0)") * F.col("freq").cast("decimal(38,0)")
    return freqs.groupBy(*by).agg(F.sum(sq).cast("decimal(38,0)").alias("sum_sq"))


def second_moment(items: DataFrame, left: int, right: int, by=PORT) -> DataFrame:
    """n, the exact sum of squared frequencies and f2 = sum_sq / n² per group."""
    by = list(by)
    n = in_range_counts(items, left, right, by)
    sums = sum_of_squares(item_frequencies(items, left, right, by), by)
    out = n.join(sums, by, "left")
    out = out.withColumn("sum_sq", F.coalesce(F.col("sum_sq"), F.lit(0).cast("decimal(38,0)")))
    f2 = F.when(F.col("n") > 0, F.col("sum_sq").cast("double") / (F.col("n").cast("double") * F.col("n").cast("double")))
    return out.select(*by, "n", "sum_sq", f2.alias("f2"))


def top_k_by(values: DataFrame, value: str, k: int, by=PORT) -> DataFrame:
    """Rows whose ``value`` reaches the K-th largest of their group, ties included, with rank.

    Only distinct values are ranked, each with its number of rows; the at most K
    values per group that qualify then pick the rows. Rows that all tie are never
    brought together.
    """
    check_k(k)
    by = list(by)
    larger = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        values.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("rank", (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1))
        .where(F.col("rank") <= k)
        .select(*by, value, F.col("rank").cast("int"))
    )
    return values.join(F.broadcast(ranks), [*by, value]).select(*values.columns, "rank")


def top_k_items(items: DataFrame, left: int, right: int, k: int, by=PORT) -> DataFrame:
    """In-range items with the K largest true frequencies per group, ties included."""
    return top_k_by(item_frequencies(items, left, right, by), "freq", k, by).select(*by, "item", "freq", "rank")


def frequency_spectrum(items: DataFrame, left: int, right: int, by=PORT) -> DataFrame:
    """How many distinct in-range items occur exactly f times, per group."""
    return item_frequencies(items, left, right, by).groupBy(*by, "freq").agg(F.count(F.lit(1)).alias("n_items"))


def batch_counts(items: DataFrame, batch_col: str = "batch_start", by=PORT) -> DataFrame:
    """Items per group and batch."""
    return items.groupBy(*by, batch_col).agg(F.count(F.lit(1)).alias("n_items"))


def _default_bucket(batch_col: str, dtype: str):
    """Coarse buckets of batches for the two-level running total: hours, or 4096 batch numbers."""
    if dtype.startswith("timestamp"):
        return F.date_trunc("hour", F.col(batch_col))
    return F.floor(F.col(batch_col) / F.lit(4096))


def items_before(counts: DataFrame, batch_col: str, by=PORT, bucket=None) -> DataFrame:
    """Add ``n_before``, the items of earlier batches of the same group, to per-batch counts.

    Two levels keep every window small however long the stream is: a running
    total over coarse buckets (hours, or 4096 batch numbers) gives each bucket's
    start, and a running total inside each bucket adds the earlier batches of
    that bucket.
    """
    by = list(by)
    if bucket is None:
        bucket = _default_bucket(batch_col, dict(counts.dtypes)[batch_col])
    keyed = counts.withColumn("_bucket", bucket)
    outer = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    starts = (
        keyed.groupBy(*by, "_bucket")
        .agg(F.sum("n_items").alias("_bucket_items"))
        .withColumn(
            "_bucket_start",
            F.coalesce(F.sum("_bucket_items").over(outer.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .drop("_bucket_items")
    )
    inner = Window.partitionBy(*by, "_bucket").orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.withColumn("_within", F.coalesce(F.sum("n_items").over(inner), F.lit(0)))
        .join(starts, [*by, "_bucket"])
        .withColumn("n_before", (F.col("_bucket_start") + F.col("_within")).cast("bigint"))
        .drop("_bucket", "_bucket_start", "_within")
    )


def accepted_batches(items: DataFrame, threshold: int, batch_col: str = "batch_start", by=PORT) -> DataFrame:
    """Whole batches accepted while the items of earlier batches stay under the threshold.

    A batch is accepted exactly when the items in earlier batches of its group
    number fewer than ``threshold``; the last accepted batch may overshoot. The
    running total runs over one row per batch, never over items.
    """
    if threshold is None or threshold < 1:
        raise ValueError("threshold must be at least 1")
    by = list(by)
    with_before = items_before(batch_counts(items, batch_col, by), batch_col, by)
    return with_before.where(F.col("n_before") < threshold).select(*by, batch_col, "n_items", "n_before")


def accepted_items(items: DataFrame, threshold: int, batch_col: str = "batch_start", by=PORT) -> DataFrame:
    """The items of the accepted batches (a semi join against the per-batch table)."""
    by = list(by)
    accepted = accepted_batches(items, threshold, batch_col, by).select(*by, batch_col)
    return items.join(accepted, [*by, batch_col], "left_semi")
