"""How much two ports carry the same items, exactly and from their Count Sketches.

The overlap of two ports is the chance that an item drawn from one and an item
drawn from the other are equal. The numerator, the inner product of both
frequency tables, is what two sketches with the same hash rows estimate: each
pair of sketch rows gives one inner product of counters, and the median counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.sketch import SketchRun


def _product(a: str, b: str):
    exact = "decimal(38,0)"
    return F.sum(F.col(a).cast(exact) * F.col(b).cast(exact))


def _paired(table: DataFrame, on: list[str], value: str, port: str = "port") -> DataFrame:
    """Rows of two different ports that agree in ``on``: ``port_a < port_b`` with ``value_a`` and ``value_b``."""
    a = table.select(*on, F.col(port).alias("port_a"), F.col(value).alias(f"{value}_a"))
    b = table.select(*on, F.col(port).alias("port_b"), F.col(value).alias(f"{value}_b"))
    return (a.join(b, on) if on else a.crossJoin(b)).where("port_a < port_b")


def port_overlap(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int) -> DataFrame:
    """``(port_a, port_b, n_common, overlap, overlap_estimate)`` for every two ports that have an item in the range.

    Items are counted per port before they meet, so a hot item is one row per
    port. Two ports without a common item have overlap 0; the estimate of a
    small overlap may be negative.
    """
    run = SketchRun.over_items(items, hash_params, left, right, [(depth, width)])
    pairs = _paired(run.n().where("n > 0"), [], "n")
    common = _paired(run.freqs, ["item"], "freq").groupBy("port_a", "port_b").agg(
        F.count(F.lit(1)).alias("n_common"), _product("freq_a", "freq_b").alias("_exact"))
    per_row = _paired(run.cells, ["row", "col"], "counter").groupBy("port_a", "port_b", "row").agg(_product("counter_a", "counter_b").alias("_sum"))
    # Two sketch rows that reach no common column have the inner product 0.
    every_row = pairs.select("port_a", "port_b", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    medians = every_row.join(per_row, ["port_a", "port_b", "row"], "left").groupBy("port_a", "port_b").agg(
        F.median(F.coalesce(F.col("_sum").cast("double"), F.lit(0.0))).alias("_median"))
    draws = F.col("n_a").cast("double") * F.col("n_b").cast("double")
    return pairs.join(common, ["port_a", "port_b"], "left").join(medians, ["port_a", "port_b"]).select(
        "port_a", "port_b", F.coalesce("n_common", F.lit(0).cast("bigint")).alias("n_common"),
        (F.coalesce(F.col("_exact").cast("double"), F.lit(0.0)) / draws).alias("overlap"), (F.col("_median") / draws).alias("overlap_estimate"))
