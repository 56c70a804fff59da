"""Nearest vectors by inner product, through 8-bit tiles with error bounds.

Vectors are packed into blocks. Each vector is also stored as 8-bit integers
with a scale and the length of its rounding error. A tile multiplies a block of
queries with a block of candidates in integers, which bounds every true inner
product from both sides. A candidate whose upper bound stays below the k-th best
lower bound cannot be among the k nearest; only the others are multiplied again
in double precision. Each tile keeps its k best per query, and heaps merge them.

The blocks are dealt over a grid, candidates by column and queries by row, and
meet in its cells. A block is copied once per cell of its column or row, not once
per block it meets.

The answer is exact: rounding only decides what is multiplied again.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.sources.workspace import materialize

BLOCK = 4096
QUERY_BLOCK = 512
# Most blocks of candidates and of queries that meet in one cell of the grid.
CELL_CANDIDATES = 8
CELL_QUERIES = 64
_BLOCK_FIELDS = "size bigint, dim bigint, ids binary, vectors binary, codes binary, scales binary, errors binary"


def finite_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of rows with an id and a finite, non-zero vector without nulls."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & finite & F.exists(v, lambda x: x != 0))
            .select(F.col(id_col).cast("bigint").alias("id"), v.alias("vector")))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """The finite vectors; repeated rows count once."""
    return finite_vectors(vectors, id_col, vector_col).dropDuplicates(["id", "vector"])


def quantized(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of each row, their scale, and a bound on the length of what rounding lost."""
    scale = np.abs(x).max(1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1) * (1 + 1e-9)


def _blocks(vectors: DataFrame, block: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            sizes = lists.value_lengths().to_numpy()
            for dim in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == dim)
                x = lists.take(pa.array(rows)).flatten().to_numpy().reshape(-1, dim)
                for at in range(0, len(rows), block):
                    part = x[at:at + block]
                    codes, scale, error = quantized(part)
                    parts = [ids[rows[at:at + block]], part, codes, scale, error]
                    yield pa.RecordBatch.from_pylist([{"size": len(part), "dim": dim} | {
                        n: p.tobytes() for n, p in zip(("ids", "vectors", "codes", "scales", "errors"), parts)}])

    return vectors.mapInArrow(run, _BLOCK_FIELDS)


def _read(row: dict, prefix: str):
    n, dim = row[f"{prefix}size"], row["dim"]
    get = lambda name, kind: np.frombuffer(row[prefix + name], kind)
    return (get("ids", np.int64), get("vectors", np.float64).reshape(n, dim), get("codes", np.int8).reshape(n, dim),
            get("scales", np.float64), get("errors", np.float64))


def tile_nearest(queries, candidates, k: int) -> list[tuple[int, list[tuple[float, int]]]]:
    """For each query of a tile: its id and at most ``k`` pairs (-inner product, id), nearest first."""
    q_ids, q, q_codes, q_scale, q_error = queries
    c_ids, c, c_codes, c_scale, c_error = candidates
    # 8-bit products of up to 1000 dimensions are exact in 32-bit floats; longer vectors use 64 bits.
    exact = np.float32 if q.shape[1] <= 1000 else np.float64
    near = (q_codes.astype(exact) @ c_codes.astype(exact).T).astype(np.float64) * q_scale[:, None] * c_scale
    q_length, c_length = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    bound = q_length[:, None] * c_error + q_error[:, None] * (c_length + c_error)
    bound += 1e-12 * q_length[:, None] * c_length
    own = q_ids[:, None] == c_ids
    low = np.where(own, -np.inf, near - bound)
    floor = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(q), -np.inf)
    result = []
    for i, keep in enumerate((near + bound >= floor[:, None]) & ~own):
        rows = np.flatnonzero(keep)
        scores = (c[rows] * q[i]).sum(1)
        result.append((int(q_ids[i]), heapq.nsmallest(k, zip((-scores).tolist(), c_ids[rows].tolist()))))
    return result


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", block: int = BLOCK,
                    cell_queries: int = CELL_QUERIES) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` vectors with the largest inner product for each query.

    Ties go to the smaller id; a query is never its own neighbour. Vectors that
    are null, zero or hold null or non-finite components take no part, and only
    vectors of equal dimension are compared. Fewer than ``k`` candidates give
    fewer rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    usable = usable_vectors(vectors, id_col, vector_col)
    tiles = max(1, math.ceil(usable.count() / block))
    candidates = materialize(_blocks(usable.repartition(tiles, "id"), block).withColumn("part", F.spark_partition_id()))
    asked = materialize(_blocks(usable_vectors(queries, id_col, vector_col), QUERY_BLOCK))
    asked = asked.select("dim", *[F.col(c).alias(f"q_{c}") for c in asked.columns if c != "dim"])
    # Few candidates get a column for each block, so that all cores have work.
    columns = math.ceil(tiles / min(CELL_CANDIDATES, max(1, tiles // 64)))
    rows = max(1, math.ceil(asked.count() / cell_queries))
    asked = asked.withColumn("row", F.pmod(F.xxhash64("q_ids"), F.lit(rows)).cast("int")).withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1))))
    candidates = candidates.withColumn("column", F.col("part") % columns).drop("part").withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))))
    pairs = asked.join(candidates, ["dim", "row", "column"])

    def run(batches):
        for batch in batches:
            found = [r for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist() for r in tile_nearest(_read(row, "q_"), _read(row, ""), k)]
            yield pa.RecordBatch.from_arrays([
                pa.array([q for q, _ in found], pa.int64()), pa.array([[{"d": d, "id": i} for d, i in best] for _, best in found],
                                                                      pa.list_(pa.struct({"d": pa.float64(), "id": pa.int64()})))], ["query_id", "best"])

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lists = ([(x["d"], x["id"]) for x in best] for best in table.column("best").to_pylist())
        best = []
        for found in lists:
            best = heapq.nsmallest(k, heapq.merge(best, found))
        return pa.table({"query_id": pa.array([key[0].as_py()] * len(best), pa.int64()), "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                         "id": pa.array([i for _, i in best], pa.int64()), "score": pa.array([-d for d, _ in best], pa.float64())})

    found = pairs.mapInArrow(run, "query_id bigint, best array<struct<d:double,id:bigint>>")
    return found.groupBy("query_id").applyInArrow(merge, "query_id bigint, rank int, id bigint, score double")
