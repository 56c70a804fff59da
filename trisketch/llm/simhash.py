"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A text's fingerprint has bit i set when more than half of its word shingles
have bit i set in their hash, so texts that share most shingles differ in few
bits. To find all pairs within a few bits without comparing everything, each
fingerprint is cut into segments: two fingerprints within ``radius`` bits agree
on some segment up to ``radius // segments`` bits. Every segment value goes into
a table; each fingerprint looks up its own values and the small Hamming balls
around them, and the full distance of every match is then verified.

Equal fingerprints are merged before any lookup, so thousands of copies cost as
much as one text.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.components import connected_components
from trisketch.sources.workspace import materialize

BITS = 64
HASH_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of one text as a signed integer; 0 when it has no words.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. A text of fewer words than ``shingle`` has one shingle, all its words.
    """
    import xxhash

    line = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    size = min(shingle, len(gaps) + 1)
    starts = np.concatenate(([0], gaps + 1))[: len(gaps) + 2 - size].tolist()
    ends = np.concatenate((gaps, [len(line)]))[size - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.fromiter((digest(line[i:j], HASH_SEED) for i, j in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint BIGINT)`` for every row; a null text counts as empty."""
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")

    def run(batches):
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {id_type}, fingerprint bigint")


def close_fingerprints(prints: DataFrame, radius: int = 2, segments: int = 2) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``radius`` bits.

    ``prints(node, fingerprint)`` holds every fingerprint once; the result
    ``(a, b)`` holds the nodes of each pair, at most once per segment. Of the two
    sides of a pair only the one with a 0 at the lowest differing bit of the
    segment looks the other up.
    """
    if not 0 <= radius < BITS or not 1 <= segments <= BITS:
        raise ValueError("radius must be in 0..63 and segments in 1..64")
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    tables, lookups = [], []
    for s, (low, high) in enumerate(zip(edges, edges[1:])):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 64 else -1))
        balls = [sum(1 << i for i in c) for k in range(radius // segments + 1) for c in combinations(range(high - low), k)]
        balls = F.array(*[F.lit(x - (1 << 64) if x >> 63 else x).cast("bigint") for x in balls])
        mine = F.filter(balls, lambda x: value.bitwiseAND(x).bitwiseAND(-x) == 0)
        tables.append(prints.select(F.lit(s).alias("segment"), value.alias("key"), F.col("node").alias("b"), F.col("fingerprint").alias("fb")))
        lookups.append(prints.select(F.lit(s).alias("segment"), value.alias("own"), F.explode(mine).alias("flip"), F.col("node").alias("a"), F.col("fingerprint").alias("fa"))
                       .select("segment", F.col("own").bitwiseXOR(F.col("flip")).alias("key"), (F.col("flip") == 0).alias("same"), "a", "fa"))
    table, lookup = tables[0], lookups[0]
    for t, q in zip(tables[1:], lookups[1:]):
        table, lookup = table.unionAll(t), lookup.unionAll(q)
    close = (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= radius) & (~F.col("same") | (F.col("fa") < F.col("fb")))
    return lookup.join(table, ["segment", "key"]).where(close).select("a", "b")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(id, fingerprint BIGINT, component)`` for every row of ``docs``.

    ``component`` is the smallest id reachable over links between fingerprints
    that differ in at most ``radius`` bits; a text without a partner has its own
    id. Rows without an id get the component of their fingerprint, null if no
    row in reach has an id. Repeated rows come back as often as they occur.
    """
    prints = materialize(with_fingerprints(docs, id_col, text_col, shingle))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("node")))
    components = connected_components(close_fingerprints(distinct.where(F.col("node").isNotNull()), radius))
    labels = distinct.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return prints.join(labels, "fingerprint").select("id", "fingerprint", "component")
