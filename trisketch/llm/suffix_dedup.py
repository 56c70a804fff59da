"""Removing passages that an earlier document already holds, byte for byte.

In suffix order, the documents' positions that start with the same bytes stand
next to each other. For every position, the nearest neighbours on both sides
that belong to an earlier document give its longest previous factor: the longest
string that starts there and also starts in an earlier document. Bytes covered
by a factor of ``length`` bytes or more are later copies and go; the first
occurrence stays.

A suffix array of a whole corpus fits no machine, so positions are dealt out
such that equal strings meet:

1. Documents are packed into pieces of a few megabytes, stored compressed.
2. Every string of ``length`` bytes has an anchor, the 16 bytes inside it with
   the smallest hash. Neighbouring strings share anchors, so there are few. Only
   strings whose anchor occurs in two documents can repeat.
3. Those strings go, as short runs of text, to the bucket of their anchor. Runs
   that a piece holds more than once are sent once. An anchor that very many
   pieces share is split: each of its strings goes to a bucket of its own hash.
4. Each bucket builds suffix order and longest previous factors, and reports the
   repeated positions back to their pieces, which cut the bytes out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trisketch.llm.worker_memory import released
from trisketch.sources.workspace import materialize

PIECE_BYTES = 2 << 20
BUCKET_BYTES = 4 << 20
SPLIT_ABOVE = 1024
_ANCHOR = 16
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_LAST = np.iinfo(np.int64).max


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * _MIX[0]
    h ^= h >> np.uint64(32)
    h += b
    h *= _MIX[1]
    h ^= h >> np.uint64(29)
    return h


def string_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` >= 8 bytes at each position; the text needs at least that many."""
    h = text.astype(np.uint64)
    for step in (1, 2, 4):
        h = h[:-step] | (h[step:] << np.uint64(8 * step))
    size = 8
    while size < length:
        step = min(size, length - size)
        h = _mixed(h[:-step], h[step:])
        size += step
    return h


def anchor_runs(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor, inside documents: first position, number of strings, anchor."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    low, size, width = string_hashes(text, _ANCHOR), 1, length - _ANCHOR + 1
    while size < width:
        step = min(size, width - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    inside = np.ones(len(low) + 1, bool)
    inside[-1] = False
    for start, end in zip(np.concatenate(([0], ends[:-1])).tolist(), ends.tolist()):
        inside[max(start, end - length + 1):end] = False
    change = np.concatenate(([True], low[1:] != low[:-1], [True]))
    first = inside[:-1] & (change[:-1] | np.concatenate(([True], ~inside[:-2])))
    last = inside[:-1] & (change[1:] | ~inside[1:])
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) - starts + 1, low[starts]


def _nearest_earlier(owner: np.ndarray, common: np.ndarray, length: int) -> np.ndarray:
    """Common prefix with the nearest entry before each one that has a smaller owner; exact from ``length`` on.

    ``common[i]`` is the prefix shared by entries i - 1 and i. Entries jump over
    those that already skipped larger owners, so few steps are needed.
    """
    before, shared, active = np.arange(len(owner)) - 1, common.copy(), np.arange(len(owner))
    while len(active):
        at = before[active]
        active = active[(at >= 0) & (shared[active] >= length) & (owner[at] >= owner[active])]
        at = before[active]
        shared[active] = np.minimum(shared[active], shared[at])
        before[active] = before[at]
    return np.where(before >= 0, shared, 0)


def previous_factors(text: np.ndarray, positions: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Longest previous factor at each position, counted up to ``length`` bytes.

    ``owner`` says to which document a position belongs; only documents with a
    smaller number are earlier.
    """
    n = len(positions)
    if not n:
        return np.zeros(0, np.int64)
    strings = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, length)[positions])
    order = np.argsort(owner, kind="stable")
    order = order[np.argsort(strings[order].view(f"S{length}").ravel(), kind="stable")]
    common = np.zeros(n + 1, np.int64)
    for at in range(1, n, 1 << 17):
        upper, lower = strings[order[at - 1:at - 1 + (1 << 17)]], strings[order[at:at + (1 << 17)]]
        differ = upper[:len(lower)] != lower
        common[at:at + len(lower)] = np.where(differ.any(1), differ.argmax(1), length)
    ranked = owner[order]
    longest = np.maximum(_nearest_earlier(ranked, common[:-1], length), _nearest_earlier(ranked[::-1], common[:0:-1], length)[::-1])
    result = np.empty(n, np.int64)
    result[order] = longest
    return result


def _pack(docs: DataFrame, id_col: str, text_col: str, piece_bytes: int) -> DataFrame:
    """Rows of ``piece, size, rows ARRAY<STRUCT>, ends BINARY, text BINARY``: documents in input order, text compressed."""
    others = [f for f in docs.schema.fields if f.name != text_col]
    schema = T.StructType([
        T.StructField("size", T.LongType()),
        T.StructField("rows", T.ArrayType(T.StructType(others))),
        T.StructField("ends", T.BinaryType()),
        T.StructField("text", T.BinaryType()),
    ])

    def run(batches):
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            rows, texts = batch.column(0), [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in batch.column(1)]
            start = size = 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= piece_bytes or i == len(texts) - 1:
                    ends = np.cumsum([len(t) for t in texts[start:i + 1]], dtype=np.int64)
                    part = rows.slice(start, i + 1 - start)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([size], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part),
                        pa.array([ends.tobytes()]), pa.array([codec.compress(b"".join(texts[start:i + 1]), asbytes=True)]),
                    ], ["size", "rows", "ends", "text"])
                    start, size = i + 1, 0

    rows = F.struct(*[F.col(f"`{f.name}`") for f in others])
    packed = docs.select(rows.alias("rows"), F.col(text_col).alias("text")).mapInArrow(run, schema)
    return packed.withColumn("piece", F.monotonically_increasing_id())


def _open(piece: dict, id_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, document ends and document ids of one piece; a missing id counts as the last."""
    text = pa.Codec("zstd").decompress(piece["text"], piece["size"], asbytes=True) if piece["size"] else b""
    ids = np.array([_LAST if r[id_col] is None else r[id_col] for r in piece["rows"]], np.int64)
    return np.frombuffer(text, np.uint8), np.frombuffer(piece["ends"], np.int64), ids


def _split(keys: np.ndarray, *columns: np.ndarray):
    """The columns' rows for each distinct key."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    return zip(keys[order][np.concatenate(([0], cuts))].tolist() if len(keys) else [], *[np.split(c[order], cuts) for c in columns])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def _arrays(table: pa.Table, name: str, kind) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py() or b"", kind) for x in table.column(name)]


_ANCHORS = pa.schema({"bucket": pa.int64(), "piece": pa.int64(), "anchors": pa.binary(), "repeated": pa.binary()})
_SHARED = pa.schema({"piece": pa.int64(), "shared": pa.binary(), "split": pa.binary()})
_RUNS = pa.schema({"bucket": pa.int64(), "piece": pa.int64(), "at": pa.binary(), "count": pa.binary(), "owner": pa.binary(), "row": pa.binary(), "size": pa.int64(), "text": pa.binary()})
_CUTS = pa.schema({"piece": pa.int64(), "at": pa.binary(), "count": pa.binary()})


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                   piece_bytes: int = PIECE_BYTES, bucket_bytes: int = BUCKET_BYTES, split_above: int = SPLIT_ABOVE,
                   rows_apart: bool = False, whole_characters: bool = False) -> DataFrame:
    """Cut every byte that a ``length``-byte string covers which also starts in a document with a smaller id.

    Returns ``row``, a struct of the other columns of ``docs`` whatever their
    names, with ``kept BINARY`` (the remaining bytes), ``n_bytes`` and
    ``removed``, an array of byte ranges (start, end).
    Strings are judged on the input and never cross documents. A null text counts
    as empty, rows with the same integer id as one document, and rows without an
    id come after all others. With ``rows_apart`` every row is a document of its
    own, and those with equal or missing ids follow each other as they are stored.
    With ``whole_characters`` a character that loses a byte goes as a whole.
    """
    if length < 2 * _ANCHOR:
        raise ValueError(f"a passage needs at least {2 * _ANCHOR} bytes")
    pieces = materialize(_pack(docs, id_col, text_col, piece_bytes))
    buckets = max(1, math.ceil((pieces.agg(F.sum("size")).first()[0] or 0) / bucket_bytes))
    many = np.uint64(buckets)

    def places(ids: np.ndarray) -> np.ndarray:
        return np.argsort(np.argsort(ids, kind="stable")) if rows_apart else ids

    def anchors(batches):
        for batch in batches:
            rows = []
            for piece in batch.to_pylist():
                text, ends, ids = _open(piece, id_col)
                starts, _, keys = anchor_runs(text, ends, length)
                owner = places(ids)[np.searchsorted(ends, starts, "right")]
                order = np.lexsort((owner, keys))
                keys, owner = keys[order], owner[order]
                first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
                repeated = owner[first] != owner[np.concatenate((first[1:], [len(keys)])) - 1] if len(keys) else np.zeros(0, bool)
                keys = keys[first]
                rows += [(b, piece["piece"], k.tobytes(), r.tobytes()) for b, k, r in _split(keys % many, keys, repeated)]
            yield from released(_table(rows, _ANCHORS)).to_batches()

    def shared(table: pa.Table) -> pa.Table:
        keys, repeated = _arrays(table, "anchors", np.uint64), np.concatenate(_arrays(table, "repeated", bool))
        piece = np.repeat(table.column("piece").to_numpy(), [len(k) for k in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))
        holders = np.diff(np.concatenate((first, [len(keys)])))
        twice = (holders > 1) | np.logical_or.reduceat(repeated[order], first)
        twice, holders = np.repeat(twice, holders), np.repeat(holders, holders)
        keep = order[twice]
        return _table([(p, k.tobytes(), s.tobytes()) for p, k, s in _split(piece[keep], keys[keep], holders[twice] > split_above)], _SHARED)

    def runs(piece: pa.Table, found: pa.Table) -> pa.Table:
        if not len(piece) or not len(found):
            return _table([], _RUNS)
        piece = piece.to_pylist()[0]
        text, ends, ids = _open(piece, id_col)
        starts, counts, keys = anchor_runs(text, ends, length)
        known, split = np.concatenate(_arrays(found, "shared", np.uint64)), np.concatenate(_arrays(found, "split", bool))
        order = np.argsort(known)
        known, split = known[order], split[order]
        place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[place] == keys
        starts, counts, keys, split = starts[hit], counts[hit], keys[hit], split[place[hit]]
        single = np.repeat(starts[split], counts[split]) + _steps(counts[split])
        starts, counts = np.concatenate((starts[~split], single)), np.concatenate((counts[~split], np.ones(len(single), np.int64)))
        strings = np.lib.stride_tricks.sliding_window_view(text, length)
        ends_with = _hash_rows(strings, starts + counts - 1)
        # Every ``length``-th string of a run and its last one cover all its bytes.
        blocks = -(-counts // length)
        step = _steps(blocks)
        inner = _mixed(_hash_rows(strings, np.repeat(starts, blocks) + length * step), step.astype(np.uint64))
        content = _mixed(np.add.reduceat(inner, np.cumsum(blocks) - blocks), ends_with + counts.astype(np.uint64))
        keys = np.concatenate((keys[~split], ends_with[len(starts) - len(single):]))
        row = np.searchsorted(ends, starts, "right")
        owner = places(ids)[row]
        # A run whose text an earlier document of this piece has too is a copy; only the first one is sent.
        order = np.lexsort((owner, content))
        first = np.concatenate(([True], content[order][1:] != content[order][:-1]))
        earliest = np.empty(len(order), np.int64)
        earliest[order] = owner[order][np.flatnonzero(first)[np.cumsum(first) - 1]]
        copy, sent = owner > earliest, owner == earliest
        rows = [(piece["piece"] % buckets, piece["piece"], _small(starts[copy]), _small(counts[copy]), None, None, None, None)]
        codec = pa.Codec("zstd", 1)
        for b, at, n, who in _split(keys[sent] % many, starts[sent], counts[sent], row[sent]):
            sizes = n + length - 1
            part = codec.compress(text[np.repeat(at, sizes) + _steps(sizes)].tobytes(), asbytes=True)
            rows.append((b, piece["piece"], _small(at), _small(n), ids[who].tobytes(), _small(who) if rows_apart else None, int(sizes.sum()), part))
        return _table(rows, _RUNS)

    def factors(table: pa.Table) -> pa.Table:
        done = table.filter(pa.compute.is_null(table.column("text")))
        cuts = [done.select(["piece", "at", "count"]).cast(_CUTS)]
        table = table.filter(pa.compute.is_valid(table.column("text")))
        if len(table):
            at, count = _arrays(table, "at", np.int32), np.concatenate(_arrays(table, "count", np.int32))
            piece = np.repeat(table.column("piece").to_numpy(), [len(a) for a in at])
            at, owner, codec = np.concatenate(at), np.concatenate(_arrays(table, "owner", np.int64)), pa.Codec("zstd")
            if rows_apart:
                place = np.stack((owner, piece, np.concatenate(_arrays(table, "row", np.int32))))
                order = np.lexsort(place[::-1])
                owner[order] = np.cumsum(np.diff(place[:, order], axis=1, prepend=place[:, order[:1]]).any(0))
            parts = zip(table.column("text"), table.column("size"))
            text = np.frombuffer(b"".join(codec.decompress(t.as_py(), n.as_py(), asbytes=True) for t, n in parts), np.uint8)
            begin = np.cumsum(count + length - 1) - (count + length - 1)
            run = np.repeat(np.arange(len(at)), count)
            step = _steps(count)
            position = begin[run] + step
            # Strings whose hash occurs once in the bucket have no previous factor of this length.
            hashes = string_hashes(text, length)[position]
            order = np.argsort(hashes)
            same = np.diff(hashes[order]) == 0
            twice = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
            twice = np.sort(twice[previous_factors(text, position[twice], owner[run[twice]], length) >= length])
            run, step = run[twice], step[twice]
            fresh = np.flatnonzero(np.concatenate(([True], (np.diff(run) != 0) | (np.diff(step) != 1)))) if len(twice) else twice
            sizes = np.diff(np.concatenate((fresh, [len(twice)])))
            run, step = run[fresh], step[fresh]
            cuts.append(_table([(p, _small(a), _small(n)) for p, a, n in _split(piece[run], at[run] + step, sizes)], _CUTS))
        return pa.concat_tables(cuts)

    others = [f for f in docs.schema.fields if f.name != text_col]
    ranges = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    result = T.StructType([T.StructField("row", T.StructType(others)), T.StructField("kept", T.BinaryType()),
                           T.StructField("n_bytes", T.LongType()), T.StructField("removed", ranges)])

    def cut(piece: pa.Table, cuts: pa.Table) -> pa.Table:
        rows = piece.column("rows").combine_chunks().flatten() if len(piece) else None
        if rows is None:
            return pa.table({})
        text, ends, _ = _open(piece.to_pylist()[0], id_col)
        at, count = (np.concatenate([np.zeros(0, np.int64), *_arrays(cuts, name, np.int32)]) for name in ("at", "count"))
        depth = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + count + length - 1, minlength=len(text) + 1)
        gone = np.cumsum(depth)[:-1] > 0
        if whole_characters and len(text):
            heads = np.flatnonzero(text & 0xC0 != 0x80)
            gone = np.repeat(np.logical_or.reduceat(gone, heads), np.diff(heads, append=len(text)))
        kept, spans = [], []
        for start, end in zip(np.concatenate(([0], ends[:-1])).tolist(), ends.tolist()):
            edge = np.flatnonzero(np.diff(np.concatenate(([False], gone[start:end], [False])).astype(np.int8)))
            kept.append(text[start:end][~gone[start:end]].tobytes())
            spans.append([{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()])
        sizes = pa.array(np.diff(ends, prepend=0), pa.int64())
        kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        return pa.Table.from_arrays([rows, pa.array(kept, pa.binary()), sizes, pa.array(spans, kind)], ["row", "kept", "n_bytes", "removed"])

    by_bucket = pieces.mapInArrow(anchors, "bucket bigint, piece bigint, anchors binary, repeated binary").groupBy("bucket")
    found = by_bucket.applyInArrow(lambda table: released(shared(table)), "piece bigint, shared binary, split binary")
    sent = pieces.groupBy("piece").cogroup(found.groupBy("piece")).applyInArrow(
        lambda piece, found: released(runs(piece, found)), "bucket bigint, piece bigint, at binary, count binary, owner binary, row binary, size bigint, text binary")
    cuts = sent.groupBy("bucket").applyInArrow(lambda table: released(factors(table)), "piece bigint, at binary, count binary")
    return pieces.groupBy("piece").cogroup(cuts.groupBy("piece")).applyInArrow(lambda piece, cuts: released(cut(piece, cuts)), result)


def remove_repeats(docs: DataFrame, **options) -> DataFrame:
    """The result of ``cut_repeats`` with the columns of ``row`` side by side; its own columns replace those of the same name."""
    out = cut_repeats(docs, **options)
    own = out.columns[1:]
    return out.select(*[F.col("row").getField(c).alias(c) for c in out.schema["row"].dataType.names if c not in own], *own)


def _small(numbers: np.ndarray) -> bytes:
    """Positions inside a piece as 32-bit integers; a piece is one row and so smaller than 2 GB."""
    return numbers.astype(np.int32).tobytes()


def _steps(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _hash_rows(strings: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes of selected fixed-length strings."""
    length, out = strings.shape[1], np.zeros(len(rows), np.uint64)
    for at in [*range(0, length - 8, 8), length - 8]:
        out = _mixed(out, np.ascontiguousarray(strings[rows, at:at + 8]).view(np.uint64).ravel())
    return out
