"""Near-duplicate vectors by random words they share.

A random set of directions gives every vector a letter: the direction along which
it lies furthest out, with its sign. Close vectors mostly get the same letter,
others hardly ever. A word is a row of letters from different sets. Vectors that
share one of several words are compared by a 64-bit sketch of signs first, then by
8-bit codes that bound their cosine. Where the bounds leave it open, the exact
cosine decides, so few pairs carry whole vectors.

Words get longer as the table grows, so the number of vectors that share one by
chance stays bounded, and the work grows with the vectors and their links.

Equal vectors are merged into one before that, so copies never make pairs.

How many words to take is calibrated: pairs exactly at the threshold are
simulated, and there are enough words to find the wanted share of them.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from trisketch.llm.vector_search import finite_vectors, quantized
from trisketch.operators.components import connected_components
from trisketch.sources.workspace import materialize

SEED = 11
LINES = 64  # directions that a letter is chosen from
CHANCE = 64  # vectors that may share a word by chance
_SKETCH = 64
_SIMULATED = 4000


def directions(dim: int, letters: int) -> np.ndarray:
    """Random directions for a sketch and for ``letters`` letters; the same ones in every task."""
    return np.random.default_rng([SEED, dim]).standard_normal((dim, _SKETCH + letters * LINES), np.float32)


def spell(vectors: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sketch of each vector, one bit per sign, and its letters from 0 to twice ``LINES``."""
    on_lines = vectors.astype(np.float32) @ lines
    sketch = np.packbits(on_lines[:, :_SKETCH] > 0, axis=1).view(np.int64)[:, 0]
    sets = on_lines[:, _SKETCH:].reshape(len(vectors), -1, LINES)
    top = np.abs(sets).argmax(2)
    return sketch, 2 * top + (np.take_along_axis(sets, top[:, :, None], 2)[:, :, 0] > 0)


def calibrate(dim: int, count: int, cosine: float, recall: float) -> tuple[int, int, int]:
    """Letters of a word, number of words, and differing sketch bits that find ``recall`` of pairs at exactly ``cosine`` among ``count`` vectors."""
    draw = np.random.default_rng(SEED)
    x, y = draw.standard_normal((2, _SIMULATED, dim))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(1)[:, None] * x
    length = np.linalg.norm(y, axis=1)[:, None]
    y = cosine * x + math.sqrt(1 - cosine ** 2) * np.divide(y, length, out=np.zeros_like(y), where=length > 0)
    lines = directions(dim, 16)
    same = float((spell(x, lines)[1] == spell(y, lines)[1]).mean())
    letters = max(1, math.ceil(math.log(max(count, 1) / CHANCE, 2 * LINES)))
    # The sketch may lose a tenth of what may be missed, the words the rest.
    missed, differ = 1 - recall, math.acos(cosine) / math.pi
    words = math.ceil(math.log(0.9 * missed) / math.log(1 - min(same ** letters, 1 - 1e-9)))
    chances = np.cumsum([math.comb(_SKETCH, k) * differ ** k * (1 - differ) ** (_SKETCH - k) for k in range(_SKETCH + 1)])
    return letters, words, int(np.searchsorted(chances, 1 - 0.1 * missed))


def _product(x: str, y: str) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, p: s + p)


def unit_blocks(batches):
    """``(ids, vectors)`` as arrays of at most 1,024 rows of one dimension; vectors have length one."""
    for batch in batches:
        ids, dims, lists = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
        for dim in np.unique(dims).tolist():
            rows = np.flatnonzero(dims == dim)
            for at in range(0, len(rows), 1024):
                part = rows[at:at + 1024]
                x = lists.take(pa.array(part)).flatten().to_numpy().reshape(-1, dim)
                x = x / np.abs(x).max(1)[:, None]
                yield ids[part], x / np.linalg.norm(x, axis=1)[:, None]


def coded(batches):
    """Vectors in 8-bit steps, with the size of a step and a bound on the length of what rounding lost."""
    for ids, x in unit_blocks(batches):
        codes, scale, lost = quantized(x)
        ends = pa.array(np.arange(0, codes.size + 1, x.shape[1], dtype=np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(scale), pa.array(lost)], ["id", "codes", "scale", "lost"])


def link_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.99) -> DataFrame:
    """``(a, b)`` with a < b for vectors whose cosine in double precision is at least ``cosine``.

    ``vectors(id, vector)`` holds finite, non-zero vectors, each once. No link is
    below the threshold; of those at it, about ``recall`` are found, of closer
    ones more.
    """
    sized = vectors.select("id", F.size("vector").alias("dim"), F.col("vector").cast("array<double>").alias("vector"))
    sizes = sized.groupBy("dim").count().collect()  # one row per dimension in use
    plans = {r["dim"]: calibrate(r["dim"], r["count"], cosine, recall) for r in sizes}

    def run(batches):
        known = {d: directions(d, letters * words) for d, (letters, words, _) in plans.items()}
        for ids, x in unit_blocks(batches):
            letters, words, _ = plans[x.shape[1]]
            sketch, spelled = spell(x, known[x.shape[1]])
            word = (spelled.reshape(-1, words, letters) @ (2 * LINES) ** np.arange(letters)) * words + np.arange(words)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(ids, words)), pa.array(np.full(word.size, x.shape[1], np.int32)),
                pa.array(word.ravel()), pa.array(np.repeat(sketch, words))], ["id", "dim", "word", "sketch"])

    placed = materialize(sized.mapInArrow(run, "id bigint, dim int, word bigint, sketch bigint"))
    most = reduce(lambda c, d: c.when(F.col("dim") == d, F.lit(plans[d][2])), plans, F.when(F.lit(False), F.lit(None)))
    other = placed.select("dim", "word", F.col("id").alias("b"), F.col("sketch").alias("sketch_b"))
    met = placed.join(other, ["dim", "word"]).where((F.col("id") < F.col("b")) & (F.bit_count(F.col("sketch").bitwiseXOR(F.col("sketch_b"))) <= most))
    pairs = met.select(F.col("id").alias("a"), "b").distinct()

    codes = sized.mapInArrow(coded, "id bigint, codes array<tinyint>, scale double, lost double")
    ca, cb = (codes.select(F.col("id").alias(side), F.struct("codes", "scale", "lost").alias(f"c{side}")) for side in "ab")
    about = _product("ca.codes", "cb.codes") * F.col("ca.scale") * F.col("cb.scale")
    # The margin covers what rounding to codes lost on both sides.
    margin = F.col("ca.lost") + F.col("cb.lost") + F.col("ca.lost") * F.col("cb.lost") + 1e-9
    rated = pairs.join(ca, "a").join(cb, "b").select("a", "b", about.alias("about"), margin.alias("margin"))
    likely = materialize(rated.where(F.col("about") + F.col("margin") >= cosine).select("a", "b", (F.col("about") - F.col("margin") >= cosine).alias("sure")))
    x = vectors.select(F.col("id").alias("a"), F.col("vector").alias("va"))
    y = vectors.select(F.col("id").alias("b"), F.col("vector").alias("vb"))
    lengths = F.sqrt(_product("va", "va")) * F.sqrt(_product("vb", "vb"))
    checked = likely.where("not sure").join(x, "a").join(y, "b").where(_product("va", "vb") / lengths >= cosine)
    return likely.where("sure").select("a", "b").unionAll(checked.select("a", "b"))


def vector_groups(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, n_links, component)`` for every row of ``vectors``.

    ``n_links`` counts the other vectors linked directly, ``component`` is the
    smallest id reachable over links. Unusable vectors (null, zero, with null or
    non-finite components) have no links and are their own component. Rows with
    one id count as one vector, the smallest if they differ.
    """
    usable = finite_vectors(vectors, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    if vectors.schema[vector_col].dataType.elementType == FloatType():  # half the size, nothing lost
        usable = usable.withColumn("vector", F.col("vector").cast("array<float>"))
    usable = materialize(usable)
    distinct = materialize(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    links = materialize(link_vectors(distinct.select("id", "vector"), cosine))
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degree = both.join(distinct.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    components = connected_components(links).withColumnRenamed("node", "id")
    figures = distinct.join(degree, "id", "left").join(components, "id", "left").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    labels = usable.join(figures, "vector").select("id", "n_links", "component")
    return vectors.select(F.col(id_col).cast("bigint").alias("id")).join(labels, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
