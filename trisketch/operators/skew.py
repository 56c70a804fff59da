"""Joins that stay balanced when one key holds a large share of the rows.

A graph hub or a hot stream item can be an endpoint of a third of all rows. A
plain shuffle join sends every row of such a key to one task. Here the keys
whose weight (rows they will bring to the join) exceeds a share of the total are
found first; by pigeonhole there are fewer than ``max_hot`` of them, so that
small table can be broadcast with a proven size bound. Rows of a hot key on the
large side are spread over ``ceil(weight / chunk)`` salts, and the per-key row
on the small side is repeated once per salt. Cold keys keep salt 0 and join as
usual. The result is exactly the plain join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALTS = "_n_salts"
_SALT = "_salt"


@dataclass(frozen=True)
class SkewPolicy:
    """When a key counts as hot and how finely its rows are split.

    A key is hot when its weight exceeds ``max(min_chunk, total / max_hot)``;
    fewer than ``max_hot`` keys can do so, which bounds the broadcast table.
    """

    min_chunk: int = 200_000
    max_hot: int = 100_000

    def __post_init__(self):
        if self.min_chunk < 1 or self.max_hot < 1:
            raise ValueError("min_chunk and max_hot must be at least 1")


DEFAULT_POLICY = SkewPolicy()


def hot_keys(weights: DataFrame, keys: list[str], weight: str, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Keys whose weight exceeds the chunk size, with the number of salts to use.

    ``weights`` holds one row per key. The total is a one-row aggregate joined
    back, so no value passes through the driver.
    """
    total = weights.agg(F.coalesce(F.sum(weight), F.lit(0)).alias("_total"))
    chunk = F.greatest(F.lit(policy.min_chunk), F.ceil(F.col("_total") / F.lit(policy.max_hot)))
    return (
        weights.crossJoin(total)
        .where(F.col(weight) > chunk)
        .select(*keys, F.ceil(F.col(weight) / chunk).cast("int").alias(_SALTS))
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    hot: DataFrame,
    hot_on: dict[str, str],
    spread_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``big`` to ``small`` on ``on`` with hot keys split over salts.

    ``hot`` comes from :func:`hot_keys`; ``hot_on`` maps join columns (a subset
    of ``on``) to the key columns of ``hot``. ``hot`` is matched by condition
    under its own column names, so one broadcast of it serves every join that
    uses it. ``spread_by`` are columns of ``big`` that vary within a key; their
    hash picks a row's salt. ``small`` must hold at most a few rows per key.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot_b = F.broadcast(hot).alias("_hot")
    n_salts = F.coalesce(F.col(f"_hot.{_SALTS}"), F.lit(1))

    def with_salts(df: DataFrame) -> DataFrame:
        mine = df.alias("_rows")
        cond = None
        for column, key in hot_on.items():
            term = F.col(f"_rows.{column}") == F.col(f"_hot.{key}")
            cond = term if cond is None else cond & term
        return mine.join(hot_b, cond, "left").select(*[F.col(f"_rows.{c}") for c in df.columns], n_salts.alias(_SALTS))

    big_salted = with_salts(big).withColumn(_SALT, F.pmod(F.xxhash64(*spread_by), F.col(_SALTS)).cast("int")).drop(_SALTS)
    small_salted = (
        with_salts(small)
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1)))
        .drop(_SALTS)
    )
    return big_salted.join(small_salted, [*on, _SALT], how).drop(_SALT)
