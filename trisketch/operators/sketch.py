"""Count Sketch of the in-range items and what it estimates.

A sketch has D rows of W signed counters. Row r hashes an item to column
h(item; a_r, b_r, W) and to a sign, -1 when h(item; a'_r, b'_r, 2) is 0 and +1
otherwise, with (a_r, b_r, a'_r, b'_r) from hash_params row r. Each occurrence
adds its sign to one cell per row. The sketch is kept sparse, one row per
reached cell, and because it is linear it is built from (item, freq) partial
aggregates rather than from every occurrence. A frequency estimate is the
median over rows of sign * counter; the second moment estimate is the median
over rows of the sum of squared counters.

Shapes (depth, width) are data columns, so several sketch shapes are built and
evaluated in one plan. The hash-row table has at most 32 rows per shape and is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import modular_hash, sign_hash
from trisketch.operators.frequency import (
    PORT,
    check_k,
    check_range,
    item_frequencies,
    sum_of_squares,
    top_k_by,
)

MAX_DEPTH = 32
SHAPE = ["depth", "width"]


def check_shape(depth: int, width: int):
    if depth is None or not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"D must be in 1..{MAX_DEPTH}, got {depth!r}")
    if width is None or width < 1:
        raise ValueError(f"W must be at least 1, got {width!r}")


def sketch_rows(hash_params: DataFrame, shapes) -> DataFrame:
    """Hash rows for each (depth, width) shape: ``depth, width, row, p, ca, cb, sa, sb``."""
    shapes = [(int(d), int(w)) for d, w in shapes]
    if not shapes:
        raise ValueError("at least one sketch shape is needed")
    for d, w in shapes:
        check_shape(d, w)
    spark = hash_params.sparkSession
    shape_table = spark.createDataFrame(shapes, "depth int, width int")
    rows = hash_params.select(
        F.col("hash_id").cast("int").alias("row"),
        F.col("p").alias("hp"),
        F.col("a").alias("ca"),
        F.col("b").alias("cb"),
        F.col("sign_a").alias("sa"),
        F.col("sign_b").alias("sb"),
    )
    return F.broadcast(shape_table.join(rows, F.col("row") < F.col("depth")))


def hashed_items(freqs: DataFrame, rows: DataFrame) -> DataFrame:
    """Each (group, item, freq) with its column and sign in every row of every shape."""
    return freqs.crossJoin(rows).select(
        *[c for c in freqs.columns],
        "depth",
        "width",
        "row",
        modular_hash(F.col("item"), F.col("ca"), F.col("cb"), F.col("width"), F.col("hp")).alias("col"),
        sign_hash(F.col("item"), F.col("sa"), F.col("sb"), F.col("hp")).alias("sign"),
    )


def sketch_cells(hashed: DataFrame, by=PORT) -> DataFrame:
    """Counters of the reached cells: the sum of sign * freq per cell."""
    return hashed.groupBy(*by, *SHAPE, "row", "col").agg(
        F.sum(F.col("sign").cast("bigint") * F.col("freq")).cast("bigint").alias("counter")
    )


def _counter_tables(cells: DataFrame, rows: DataFrame, by) -> DataFrame:
    """One row per group and shape with ``sketch``: every sketch row's hash beside its counters in column order.

    Empty cells become zeros up to the last one reached, at most p of them.
    """
    reached = F.sort_array(F.collect_list(F.struct("col", "counter")))
    per_row = cells.groupBy(*by, *SHAPE, "row").agg(reached.alias("_reached"))
    zero = F.lit(0).cast("bigint")

    def after_gap(cell, i):
        gap = cell["col"] - F.coalesce(F.get("_reached", i - 1)["col"], F.lit(-1)) - 1
        return F.concat(F.array_repeat(zero, gap), F.array(cell["counter"]))

    counters = F.flatten(F.transform("_reached", after_gap)).alias("counters")
    return per_row.join(rows, [*SHAPE, "row"]).groupBy(*by, *SHAPE).agg(
        F.collect_list(F.struct("ca", "cb", "sa", "sb", "hp", counters)).alias("sketch"))


def sketch_estimates_from(freqs: DataFrame, cells: DataFrame, rows: DataFrame, by=PORT) -> DataFrame:
    """Median over rows of sign * counter for every item of ``freqs`` (never clamped or rounded).

    A whole sketch is one small row, so an item looks its D counters up in place
    and is neither repeated per sketch row nor regrouped. Whether the sketches
    are broadcast is left to Spark, which knows their size by then.
    """
    by = list(by)
    sketches = _counter_tables(cells, rows, by)
    joined = freqs.join(sketches, by) if by else freqs.crossJoin(sketches)
    item = F.col("item")

    def signed(r):
        counter = F.get(r["counters"], modular_hash(item, r["ca"], r["cb"], F.col("width"), r["hp"]))
        return sign_hash(item, r["sa"], r["sb"], r["hp"]).cast("bigint") * F.coalesce(counter, F.lit(0).cast("bigint"))

    # A sketch row without any cell counts as zeros.
    missing = F.array_repeat(F.lit(0).cast("bigint"), F.col("depth") - F.size("sketch"))
    ordered = F.sort_array(F.concat(F.transform("sketch", signed), missing))
    low = F.get("_signed", F.floor((F.col("depth") - 1) / 2).cast("int"))
    high = F.get("_signed", F.floor(F.col("depth") / 2).cast("int"))
    return joined.select(*by, *SHAPE, "item", "freq", ordered.alias("_signed")).select(
        *by, *SHAPE, "item", "freq", (low + (high - low) / 2).alias("estimate"))


def moment_estimates_from(cells: DataFrame, by=PORT) -> DataFrame:
    """Median over rows of the sum of squared counters, per group and shape (not yet divided by n²)."""
    sq = F.col("counter").cast("decimal(38,0)") * F.col("counter").cast("decimal(38,0)")
    per_row = cells.groupBy(*by, *SHAPE, "row").agg(F.sum(sq).alias("_row_sq"))
    return per_row.groupBy(*by, *SHAPE).agg(F.median(F.col("_row_sq").cast("double")).alias("_median_sq"))


class SketchRun:
    """Frequencies, hashes, cells and estimates of one or more sketch shapes.

    ``freqs`` holds ``*by, item, freq`` of the in-range items and ``lengths``
    ``*by, n_items, n`` (stream length and in-range count) for every group
    holding an item. ``cells`` defaults to the sketch built from ``freqs``; a
    sketch kept elsewhere (for example by a stream) can be passed instead,
    since the sketch is linear and both give the same counters.
    """

    def __init__(self, freqs: DataFrame, lengths: DataFrame, rows: DataFrame, by=PORT, cells: DataFrame | None = None):
        self.by = list(by)
        self.freqs = freqs
        self.lengths = lengths
        self.rows = rows
        self.hashed = hashed_items(freqs, rows)
        self.cells = sketch_cells(self.hashed, self.by) if cells is None else cells

    @classmethod
    def over_items(cls, items: DataFrame, hash_params: DataFrame, left: int, right: int, shapes, by=PORT) -> "SketchRun":
        check_range(left, right)
        by = list(by)
        freqs = item_frequencies(items, left, right, by)
        in_range = F.col("item").between(F.lit(left), F.lit(right))
        lengths = items.groupBy(*by).agg(F.count(F.lit(1)).alias("n_items"), F.count(F.when(in_range, 1)).alias("n"))
        return cls(freqs, lengths, sketch_rows(hash_params, shapes), by)

    def estimates(self) -> DataFrame:
        return sketch_estimates_from(self.freqs, self.cells, self.rows, self.by)

    def n(self) -> DataFrame:
        return self.lengths.select(*self.by, "n")

    def f2_estimates(self) -> DataFrame:
        """``*by, depth, width, n, f2_estimate`` for every group holding an item."""
        shapes = self.rows.select(*SHAPE).distinct()
        grid = self.n().crossJoin(shapes)
        med = moment_estimates_from(self.cells, self.by)
        joined = grid.join(med, [*self.by, *SHAPE], "left")
        nn = F.col("n").cast("double") * F.col("n").cast("double")
        return joined.select(*self.by, *SHAPE, "n", F.when(F.col("n") > 0, F.col("_median_sq") / nn).alias("f2_estimate"))

    def top_k_errors(self, k: int) -> DataFrame:
        """True and estimated frequency of the top-K items by true frequency, with relative error; only those are estimated."""
        check_k(k)
        top = top_k_by(self.freqs, "freq", k, self.by).select(*self.by, "item", "freq")
        estimates = sketch_estimates_from(top, self.cells, self.rows, self.by)
        rel = F.abs(F.col("estimate") - F.col("freq")) / F.col("freq")
        return estimates.select(*self.by, *SHAPE, "item", "freq", "estimate", rel.alias("rel_error"))

    def report(self, k: int) -> DataFrame:
        """Counts, distinct items, average top-K error and both second moments, per group and shape.

        Needs at least one grouping column; a single stream can use a constant one.
        """
        if not self.by:
            raise ValueError("report needs a grouping column")
        by = self.by
        f2e = self.f2_estimates().drop("n")
        n_distinct = self.freqs.groupBy(*by).agg(F.count(F.lit(1)).alias("n_distinct"))
        sums = sum_of_squares(self.freqs, by)
        errors = self.top_k_errors(k).groupBy(*by, *SHAPE).agg(F.avg("rel_error").alias("avg_rel_error"))
        out = (
            self.lengths.join(f2e, by)
            .join(n_distinct, by, "left")
            .join(sums, by, "left")
            .join(errors, [*by, *SHAPE], "left")
        )
        nn = F.col("n").cast("double") * F.col("n").cast("double")
        return out.select(
            *by,
            *SHAPE,
            F.col("n_items").cast("bigint").alias("n_items"),
            F.col("n").cast("bigint").alias("n_in_range"),
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
            F.when(F.col("n") > 0, F.col("avg_rel_error")).alias("avg_rel_error"),
            F.when(F.col("n") > 0, F.coalesce(F.col("sum_sq"), F.lit(0)).cast("double") / nn).alias("f2"),
            F.col("f2_estimate"),
        )


def item_hashes(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int, by=PORT) -> DataFrame:
    """Column and sign of every distinct in-range item in each sketch row."""
    run = SketchRun.over_items(items, hash_params, left, right, [(depth, width)], by)
    return run.hashed.select(*by, "item", "row", "col", "sign")


def count_sketch(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int, by=PORT) -> DataFrame:
    """Reached cells of the Count Sketch per group: ``*by, row, col, counter``."""
    run = SketchRun.over_items(items, hash_params, left, right, [(depth, width)], by)
    return run.cells.select(*by, "row", "col", "counter")


def merge_sketches(cells: DataFrame, by=()) -> DataFrame:
    """Cell-wise sum of sketches with the same shape and hash rows (sketches are linear)."""
    return cells.groupBy(*by, "row", "col").agg(F.sum("counter").cast("bigint").alias("counter"))


def sketch_estimates(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int, by=PORT) -> DataFrame:
    """Sketch estimate of every distinct in-range item."""
    run = SketchRun.over_items(items, hash_params, left, right, [(depth, width)], by)
    return run.estimates().select(*by, "item", "estimate")


def second_moment_estimate(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int, by=PORT) -> DataFrame:
    """n and the sketch estimate of the normalised second moment per group holding an item."""
    run = SketchRun.over_items(items, hash_params, left, right, [(depth, width)], by)
    return run.f2_estimates().select(*by, "n", "f2_estimate")


def top_k_errors(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int, k: int, by=PORT) -> DataFrame:
    """Top-K items by true frequency with their sketch estimate and relative error."""
    run = SketchRun.over_items(items, hash_params, left, right, [(depth, width)], by)
    return run.top_k_errors(k).select(*by, "item", "freq", "estimate", "rel_error")


def frequency_report(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int, k: int, by=PORT) -> DataFrame:
    """The stream summary per group: counts, distinct items, top-K error, exact and estimated F2."""
    run = SketchRun.over_items(items, hash_params, left, right, [(depth, width)], by)
    return run.report(k).drop(*SHAPE)


def sketch_heavy_hitters(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int, phi: float, by=PORT) -> DataFrame:
    """In-range items whose estimate reaches phi * n, with their true frequency."""
    if phi is None or not 0 < phi <= 1:
        raise ValueError("phi must be in (0, 1]")
    by = list(by)
    run = SketchRun.over_items(items, hash_params, left, right, [(depth, width)], by)
    joined = run.estimates().join(run.n(), by)
    return joined.where(F.col("estimate") >= F.lit(phi) * F.col("n")).select(*by, "item", "estimate", "freq")


def sketch_top_k_items(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int, k: int, by=PORT) -> DataFrame:
    """The K in-range items with the largest sketch estimates per group, ties included."""
    run = SketchRun.over_items(items, hash_params, left, right, [(depth, width)], by)
    return top_k_by(run.estimates().select(*by, "item", "estimate"), "estimate", k, by).select(*by, "item", "estimate", "rank")


def sketch_error_all_items(items: DataFrame, hash_params: DataFrame, left: int, right: int, depth: int, width: int, by=PORT) -> DataFrame:
    """Average and largest relative error over all distinct in-range items, and how many are exact."""
    run = SketchRun.over_items(items, hash_params, left, right, [(depth, width)], by)
    rel = F.abs(F.col("estimate") - F.col("freq")) / F.col("freq")
    return run.estimates().groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.avg(rel).alias("avg_rel_error"),
        F.max(rel).alias("max_rel_error"),
        F.count(F.when(F.col("estimate") == F.col("freq"), 1)).alias("n_exact"),
    )


def sketch_accuracy_sweep(items: DataFrame, hash_params: DataFrame, left: int, right: int, k: int, shapes, by=PORT) -> DataFrame:
    """Top-K error, F2 estimate and exact F2 for several (D, W) shapes in one plan."""
    run = SketchRun.over_items(items, hash_params, left, right, shapes, by)
    return run.report(k).select(*by, "depth", "width", "avg_rel_error", "f2_estimate", "f2")
