"""Items whose frequency changed most from one hour to the next, exactly and by sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.frequency import PORT, items_in_range, top_k_by
from trisketch.operators.sketch import hashed_items, sketch_cells, sketch_estimates_from, sketch_rows

HOUR = 3600


def hourly_changes(items: DataFrame, left: int, right: int, by=PORT) -> DataFrame:
    """``(*by, hour_start, item, freq, freq_before)`` of in-range items for every hour after a group's first, up to its last.

    An item's hour counts for itself and, as the hour before, for the next one,
    so an hour without items needs no row of its own. Items that occur in neither hour have no row.
    """
    by = list(by)
    seconds = F.unix_timestamp("batch_start")
    hourly = items_in_range(items, left, right).groupBy(*by, (seconds - F.pmod(seconds, F.lit(HOUR))).alias("hour"), "item").agg(F.count(F.lit(1)).alias("n"))
    ends = hourly.groupBy(*by).agg(F.min("hour").alias("_first"), F.max("hour").alias("_last"))
    none = F.lit(0).cast("bigint")
    this, after = F.struct("hour", F.col("n").alias("freq"), none.alias("before")), F.struct((F.col("hour") + HOUR).alias("hour"), none.alias("freq"), F.col("n").alias("before"))
    both = hourly.select(*by, "item", F.explode(F.array(this, after)).alias("_at")).select(*by, "item", "_at.*")
    inside = both.join(ends, by) if by else both.crossJoin(ends)
    return (inside.where((F.col("hour") > F.col("_first")) & (F.col("hour") <= F.col("_last")))
            .groupBy(*by, F.timestamp_seconds("hour").alias("hour_start"), "item")
            .agg(F.sum("freq").alias("freq"), F.sum("before").alias("freq_before")))


def trending_items(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int, k: int, by=PORT) -> DataFrame:
    """Per hour the items with the ``k`` largest changes up or down, ties included, beside the change that sketches report.

    A sketch is linear, so the sketch of the changes equals the difference of the two hours' sketches.
    """
    groups = [*by, "hour_start"]
    changes = hourly_changes(items, left, right, by).withColumn("change", F.col("freq") - F.col("freq_before")).where("change != 0")
    rows = sketch_rows(hash_params, [(depth, width)])
    as_freq = changes.select(*groups, "item", F.col("change").alias("freq"))
    top = top_k_by(changes.withColumn("_size", F.abs("change")), "_size", k, groups).drop("_size")
    estimates = sketch_estimates_from(top.select(*groups, "item", F.col("change").alias("freq")), sketch_cells(hashed_items(as_freq, rows), groups), rows, groups)
    return top.join(estimates.select(*groups, "item", F.col("estimate").alias("change_estimate")), [*groups, "item"]).select(
        *groups, "item", "freq", "freq_before", "change", "change_estimate", "rank")
