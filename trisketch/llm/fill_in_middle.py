"""Texts rearranged so that a model learns to fill in their middle, and back.

A text is cut in three between tokens and its middle moves to the end, marked:
``<P>`` prefix ``<S>`` suffix ``<M>`` middle, or with the suffix first. Many texts
are handled as one run of bytes: every part moves by some distance, the changes
of that distance at the cuts add up to the shift of every byte, and one scatter
writes all outputs. Gathering with the same kind of shifts restores the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_IS_MARK = np.isin(np.arange(256), list(b"PSM"))
# Bytes of text that are rearranged at once; a longer text goes by itself.
_SLICE_BYTES = 1 << 20


def _slices(batch: pa.RecordBatch, column: int):
    """Runs of rows with their bytes in one array and the places where each row starts and the last one ends."""
    binary = batch.column(column).cast(pa.large_binary())
    bounds = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(batch):
        after = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _SLICE_BYTES, "right")) - 1)
        yield batch.slice(first, after - first), data[bounds[first]:bounds[after]], bounds[first:after + 1] - bounds[first]
        first = after


def _shifted(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` bytes goes: parts begin at ``starts``, in order, and move by ``shifts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts.ravel(), np.diff(shifts.ravel(), prepend=0))
    return np.cumsum(change[:size]) + np.arange(size)


def _marks(data: np.ndarray) -> np.ndarray:
    """Where the three-byte marks start."""
    return np.flatnonzero((data[:-2] == PREFIX[0]) & _IS_MARK[data[1:-1]] & (data[2:] == PREFIX[2])) if len(data) > 2 else np.zeros(0, np.int64)


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers)


def _part_starts(out: np.ndarray, lengths: tuple, suffix_first: np.ndarray) -> tuple:
    """Where prefix, middle and suffix start in outputs that start at ``out``."""
    prefix, middle, suffix = lengths
    mark = len(PREFIX)
    return (out + mark + np.where(suffix_first, suffix + mark, 0), out + 3 * mark + prefix + suffix,
            out + mark + np.where(suffix_first, 0, prefix + mark))


def _rearrange(data: np.ndarray, bounds: np.ndarray, one: np.ndarray, two: np.ndarray, wanted: np.ndarray, suffix_first: np.ndarray):
    """Cut and rearrange the texts of one run of bytes."""
    start, end = bounds[:-1], bounds[1:]
    token_ends = ~_IS_SPACE[data]
    token_ends[:-1] &= _IS_SPACE[data[1:]]
    token_ends[end[end > start] - 1] = True
    token_ends = np.append(0, np.flatnonzero(token_ends) + 1)
    before = np.searchsorted(token_ends, start, "right") - 1
    n_tokens = np.searchsorted(token_ends, end, "right") - 1 - before
    cuts = [np.where(units > 0, token_ends[before + units], start) for units in (one % (n_tokens + 1), two % (n_tokens + 1))]
    p, m = np.minimum(*cuts), np.maximum(*cuts)

    marks = _marks(data)
    rows = np.searchsorted(bounds, marks, "right") - 1
    moved = wanted & (end > start)
    moved[rows[marks + 3 <= end[rows]]] = False

    new_bounds = np.append(0, np.cumsum(end - start + 9 * moved))
    out = new_bounds[:-1]
    lengths = p - start, m - p, end - m
    places = _part_starts(out, lengths, suffix_first)
    shifts = np.stack([np.where(moved, place - old, out - start) for place, old in zip(places, (start, p, m))], axis=1)
    output = np.empty(new_bounds[-1], np.uint8)
    output[_shifted(np.stack([start, p, m], axis=1), shifts, len(data))] = data
    for mark, place in zip((PREFIX, MIDDLE, SUFFIX), places):
        output[place[moved, None] + np.arange(-3, 0)] = np.frombuffer(mark, np.uint8)

    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    counts = [pa.array(characters[b] - characters[a], mask=~moved) for a, b in ((start, p), (p, m))]
    forms = np.where(moved, np.where(suffix_first, SUFFIX_FIRST, PREFIX_FIRST), PLAIN)
    return [pa.array(n_tokens), pa.array(forms.astype(object), pa.string()), *counts, _strings(output, new_bounds)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, form, prefix_chars, middle_chars, output)``, one row per row of ``docs``.

    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of these
    with the suffix first (form ``spm``, else ``psm``). A token is a word with the
    white space before it, or the white space that ends a text. Cuts and form
    follow from the seed and the id alone, so copies of a row come out equal; a
    missing id draws like an empty one. Texts that are empty, null or already
    hold a mark stay as they are (``plain``, null character counts).
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("_draws", 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"), draws.alias("_draws")).select(
        "id", "text", draw[0].alias("one"), draw[1].alias("two"), (draw[2] % 100 < percent).alias("wanted"),
        (draw[3] % 100 < suffix_first_percent).alias("suffix_first"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for rows, data, bounds in _slices(batch, 1):
                drawn = [c.to_numpy(zero_copy_only=False) for c in rows.columns[2:]]
                yield pa.RecordBatch.from_arrays([rows.column(0), *_rearrange(data, bounds, *drawn)],
                                                 ["id", "n_tokens", "form", "prefix_chars", "middle_chars", "output"])

    return rows.mapInArrow(run, f"id {id_type}, n_tokens bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def _restore(data: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> pa.Array:
    """The texts behind the outputs in one run of bytes."""
    start, end, moved = bounds[:-1], bounds[1:], form != PLAIN
    marks = _marks(data)
    rows = np.searchsorted(bounds, marks, "right") - 1
    marks = marks[moved[rows] & (marks + 3 <= end[rows])].reshape(-1, 3)
    second, third = end.copy(), end.copy()
    second[moved], third[moved] = marks[:, 1], marks[:, 2]
    suffix_first = form == SUFFIX_FIRST
    one, two = second - start - 3, third - second - 3
    lengths = np.where(suffix_first, two, one), end - third - 3, np.where(suffix_first, one, two)
    new_bounds = np.append(0, np.cumsum(end - start - 9 * moved))
    at = new_bounds[:-1]
    p, m = np.where(moved, at + lengths[0], at), np.where(moved, at + lengths[0] + lengths[1], at)
    places = _part_starts(start, lengths, suffix_first)
    shifts = np.stack([np.where(moved, place - new, start - at) for place, new in zip(places, (at, p, m))], axis=1)
    return _strings(data[_shifted(np.stack([at, p, m], axis=1), shifts, new_bounds[-1])], new_bounds)


def restore_texts(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """``rows`` of ``fill_in_middle`` with the original text, from ``form`` and ``output``, in place of the output.

    A null output gives an empty text; further columns are kept.
    """
    kept = [c for c in rows.columns if c != "output"]
    types = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)

    def run(batches):
        for batch in batches:
            for part, data, bounds in _slices(batch, len(kept)):
                form = part.column(kept.index("form")).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], _restore(data, bounds, form)], [*kept, text_col])

    return rows.select(*[F.col(f"`{c}`") for c in kept], F.coalesce("output", F.lit("")).alias("output")).mapInArrow(run, f"{types}, `{text_col}` string")
