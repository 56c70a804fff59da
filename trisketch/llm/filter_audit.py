"""How a chain of filters interacts: what each removes, at any place of any order.

Every part of the corpus keeps one sorted posting list per filter, with the
documents that fail it. What an order removes at a step is the difference of two
unions of these lists, so the unions of all sets of filters answer for all
orders. The lists are cut into id ranges of bounded size; the lists of a range are
merged by galloping, which leaps over a run that no other list interrupts, and
the sizes of all ranges are summed.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_FILTERS = 6
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))  # all but the first byte of a character


def _gallop(places: list[int], value: int, at: int) -> int:
    """The first position from ``at`` on that holds no place below ``value``: doubling steps, then halving the last one."""
    step, low = 1, at
    while at + step < len(places) and places[at + step] < value:
        low = at + step
        step *= 2
    return bisect_left(places, value, low, min(at + step + 1, len(places)))


def merged(lists: list[list[int]]) -> list[int]:
    """The union of sorted lists without repeats."""
    heads = [(places[0], nth, 0) for nth, places in enumerate(lists) if places]
    heapq.heapify(heads)
    union: list[int] = []
    while heads:
        head, nth, at = heads[0]
        places = lists[nth]
        if union and union[-1] == head:
            after = at + 1
        else:
            others = min((h[0] for h in heads[1:3]), default=None)
            after = len(places) if others is None else max(at + 1, _gallop(places, others, at))
            union += places[at:after]
        if after < len(places):
            heapq.heapreplace(heads, (places[after], nth, after))
        else:
            heapq.heappop(heads)
    return union


def failing_unions(rows: DataFrame, filters: list[str], marks: list[str], part: str, id_col: str) -> DataFrame:
    """``(part, n_docs, unions)``: the size of the union of failing documents for every set of filters.

    ``filters`` and ``marks`` name boolean columns of ``rows``. Entry s of
    ``unions`` stands for the filters whose bits are set in s; it counts the
    documents, and under each mark's name those that carry the mark.

    Ranges are cut by part and id, so a part that holds most rows is spread over
    many tasks. A posting list holds the places of its documents within the
    range, so repeated or missing ids count row by row.
    """
    if not 1 <= len(filters) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited")
    sets, n = range(1 << len(filters)), len(filters)
    sizes = ["size", *marks]

    def run(batches):
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            code = parts.indices.to_numpy()
            failed = [c.to_numpy(zero_copy_only=False) for c in batch.columns[1:n + 1]]
            marked = [c.to_numpy(zero_copy_only=False) for c in batch.columns[n + 1:]]
            cuts = [0, *(np.flatnonzero(np.diff(code)) + 1).tolist(), len(code)]
            for first, after in zip(cuts, cuts[1:]):
                postings = [np.flatnonzero(f[first:after]).tolist() for f in failed]
                unions = [merged([p for i, p in enumerate(postings) if s >> i & 1]) for s in sets]
                counts = [[len(u) for u in unions], *([int(np.count_nonzero(m[first:after][u])) for u in unions] for m in marked)]
                yield pa.RecordBatch.from_arrays(
                    [parts.dictionary.take(pa.array([code[first]] * len(sets))), pa.array(sets, pa.int32()),
                     pa.array([after - first] * len(sets), pa.int64()), *(pa.array(c, pa.int64()) for c in counts)],
                    ["part", "filters", "n_docs", *sizes])

    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in (*filters, *marks)]
    ranges = (rows.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(id_col).alias("_id"), *flags)
              .repartitionByRange("part", "_id").sortWithinPartitions("part", "_id").select("part", *filters, *marks))
    found = ranges.mapInArrow(run, "part string, filters int, n_docs bigint, " + ", ".join(f"`{s}` bigint" for s in sizes))
    totals = found.groupBy("part", "filters").agg(*(F.sum(c).alias(c) for c in ("n_docs", *sizes)))
    return totals.groupBy("part").agg(F.first("n_docs").alias("n_docs"), F.sort_array(F.collect_list(F.struct("filters", *sizes))).alias("unions"))


def audit_orders(unions: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """One row per part, order of the filters and step, from the result of ``failing_unions``.

    ``kept`` and ``removed`` are what the step leaves and takes; ``redundant``
    fails its filter but was gone before; ``unique_fails`` fails no other filter;
    ``shapley`` sums what the filter removes over all orders. For every mark
    there is a column of its name with the removed documents that carry it.
    """
    everything = (1 << len(filters)) - 1
    steps, before = [], 0
    for order in permutations(range(len(filters))):
        before = 0
        for step, nth in enumerate(order, 1):
            steps.append(("".join(filters[i] for i in order), step, nth, before, before | 1 << nth, 1 << nth, everything ^ 1 << nth))
            before |= 1 << nth
    spark = unions.sparkSession
    orders = spark.createDataFrame(steps, "filter_order string, step int, _nth int, _before int, _after int, _alone int, _others int")

    def size(which: str | int, what: str = "size") -> Column:
        return F.get("unions", F.col(which) if isinstance(which, str) else F.lit(which))[what]

    removed = size("_after") - size("_before")
    out = unions.crossJoin(F.broadcast(orders)).select(
        "part", "filter_order", "step", "_nth", (F.col("n_docs") - size("_after")).alias("kept"), removed.alias("removed"),
        (size("_alone") - removed).alias("redundant"), (size(everything) - size("_others")).alias("unique_fails"),
        *((size("_after", m) - size("_before", m)).alias(m) for m in marks))
    totals = out.groupBy("part", "_nth").agg(F.sum("removed").alias("shapley"))
    return out.join(totals, ["part", "_nth"]).drop("_nth")


def text_checks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``(id, part, A, B, C, D, digest)``: four checks that whole texts fail, and a digest to find equal ones.

    A: under 50 words; B: fewer than 65 % of the words are distinct; C: over 5 %
    of the characters are capitals A to Z; D: one of ``#$%&*|`` occurs. Words are
    runs without ASCII white space and mind the case. A null text or part counts as empty.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            found = []
            for scalar in batch.column(2):
                text = scalar.as_py()
                words = text.split()  # bytes split at ASCII white space only
                characters = len(text) - _count(text, _CONTINUATION)
                found.append((len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * _count(text, _CAPITALS) > 5 * characters,
                              _count(text, b"#$%&*|") > 0, sha256(text).digest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), [pa.bool_()] * 4 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["id", "part", *"ABCD", "digest"])

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"id {id_type}, part string, A boolean, B boolean, C boolean, D boolean, digest binary")


def _count(text: bytes, which: bytes) -> int:
    return len(text) - len(text.translate(None, which))


def mark_copies(rows: DataFrame, name: str = "E") -> DataFrame:
    """``rows`` with a boolean column: whether a smaller id has the same ``digest``; a missing id neither is nor has a smaller one.

    Only digests that occur again are looked up, and Spark may split the rows of one that is very common.
    """
    again = rows.groupBy("digest").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").select("digest", "_first")
    joined = rows.join(again, "digest", "left")
    return joined.withColumn(name, F.coalesce(F.col("id") > F.col("_first"), F.lit(False))).drop("digest", "_first")
