"""The n best segmentations of a text into vocabulary pieces, and back.

All ways to cut a text into pieces form a lattice. A forward Viterbi pass gives
the best score from the start to every position. A backward A-star search then
extends partial segmentations from the end; the forward score is exactly what
the missing part can still reach, so complete segmentations come out best first.

No piece spans the start of a word, so the lattice of a text is a chain of word
lattices. The best and second best score of all distinct words of many texts are
found together, a character at a time. Only the words whose second choice costs
least can differ in the n best segmentations of a text; those are searched by themselves.
"""

from __future__ import annotations

import heapq
import math
import os
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trisketch.llm.worker_memory import released

SPACE = "▁"
# Bytes of text whose words are handled together, and of pieces in one batch of results.
_TEXT_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20
# Characters of distinct words searched together. Longer words are searched one by one, and so are words with choices closer than this.
_BLOCK_CHARS = 1 << 16
_LONG_WORD = 64
_TIE = 1e-9
# A character takes 21 bits; this one does not exist.
_CHAR_BITS = 21
_NO_CHAR = (1 << _CHAR_BITS) - 1


class Vocabulary:
    """Pieces of a SentencePiece model with their scores.

    Unigram models store log probabilities. BPE models store the order of merges
    instead; there ``counts`` tells how often each piece occurs (see
    ``piece_counts``), and without them a piece's log probability follows Zipf's law over that order.
    Characters without a piece become their UTF-8 bytes.
    """

    def __init__(self, path: str, counts: bytes | None = None):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain}
        if min(scores.values()) < -1000:
            often = memoryview(counts).cast("q") if counts else None
            total = sum(often) + len(scores) if counts else 0
            scores = {i: math.log((often[i] + 1) / total) if counts else -math.log(2 - s) for i, s in scores.items()}
        self.pieces = {model.id_to_piece(i): (s, i) for i, s in scores.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = {i: p.encode("utf-8") for p, (_, i) in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.byte_score = min(s for s, _ in self.pieces.values()) - 1
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("a piece of this vocabulary spans the start of a word")

    @cached_property
    def steps(self) -> dict[str, tuple | None]:
        """Every beginning of a piece, with score and id where it is a piece: a search stops where none goes on."""
        return {p[:i]: None for p in self.pieces for i in range(1, len(p))} | {p: (s, (i,)) for p, (s, i) in self.pieces.items()}

    @cached_property
    def tree(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The beginnings of pieces as nodes 1, 2, ...: sorted keys of parent node and last character; scores and ids by node.

        A node where no piece ends has the score -inf, and so has node 0, the empty beginning.
        Characters that are a single byte count as pieces.
        """
        pieces = {chr(b): (self.byte_score, self.byte_ids[b]) for b in range(128)} | self.pieces
        starts = sorted({p[:i] for p in pieces for i in range(1, len(p) + 1)}, key=lambda p: (len(p), p))
        node = {"": 0} | {p: i for i, p in enumerate(starts, 1)}
        found = [pieces.get(p, (-math.inf, 0)) for p in ["", *starts]]
        keys = np.array([node[p[:-1]] << _CHAR_BITS | ord(p[-1]) for p in starts])
        return keys, np.array([s for s, _ in found]), np.array([i for _, i in found], np.uint32)

    @cached_property
    def spelled(self) -> pa.Array:
        """The bytes of every piece by its id, null for ids that stand for no text."""
        return pa.array([self.bytes_of.get(i) for i in range(max(self.bytes_of) + 1)], pa.binary())

    def decode(self, ids) -> str:
        return self.decode_all([array("I", ids).tobytes()])[0].as_py()

    def decode_all(self, codes: list[bytes | None]) -> pa.Array:
        """The texts of many segmentations, given as little-endian 32-bit integers."""
        ends = np.cumsum([0, *(len(c or b"") // 4 for c in codes)])
        pieces = self.spelled.take(pa.array(np.frombuffer(b"".join(c or b"" for c in codes), "<u4")))
        if pieces.null_count:
            raise ValueError("an id stands for no piece of text")
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces), b"").cast(pa.string())
        texts = pc.utf8_slice_codeunits(pc.replace_substring(texts, SPACE, " "), 1)
        return pc.if_else(pa.array([c is not None for c in codes], pa.bool_()), texts, None)


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``_TEXT_BYTES`` of text, at least one row each."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(batch):
        done = sizes[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(sizes, done + _TEXT_BYTES, "right")))
        yield batch.slice(first, after - first)
        first = after


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of texts with visible spaces, cut in front of every run of spaces.

    The second array numbers the words of all texts in order, the first tells where each text starts there.
    """
    texts = texts.cast(pa.binary()).fill_null(b"")
    space = SPACE.encode()
    shown = pc.if_else(pc.equal(pc.binary_length(texts), 0), b"", pc.binary_join_element_wise(space, pc.replace_substring(texts, b" ", space), b""))
    # No text in UTF-8 holds the byte 255, so it can mark the cuts. What stands before the first one is empty.
    marked = pc.replace_substring(pc.replace_substring(shown, space, b"\xff" + space), space + b"\xff", space)
    cut = pc.split_pattern(marked, b"\xff")
    words = cut.flatten().dictionary_encode()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])
    numbers = np.delete(words.indices.to_numpy(), starts[:-1])
    return words.dictionary.cast(pa.string()), starts - np.arange(len(starts)), numbers


def _model_file(model_path: str | None) -> str:
    return model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def _vocabulary(model_path: str | None, counts: bytes | None = None) -> Vocabulary:
    """The vocabulary of a model file; a Python worker keeps it from task to task."""
    return Vocabulary(_model_file(model_path), counts)


def piece_counts(docs: DataFrame, model_path: str | None = None, text_col: str = "text") -> bytes:
    """How often the model's own encoding of all texts uses each piece.

    No piece spans the start of a word, so each distinct word of many texts is
    encoded once and multiplied. The result has one 64-bit integer per piece of the
    vocabulary, which bounds what reaches the driver.
    """
    def run(batches):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=_model_file(model_path))
        counts, space = np.zeros(model.get_piece_size(), np.int64), [model.piece_to_id(SPACE)]
        for batch in batches:
            for part in text_slices(batch, 0):
                words, _, numbers = cut_words(part.column(0))
                often = np.bincount(numbers, minlength=len(words))
                # The model adds a space in front; a last word may be nothing else.
                codes = [ids or space for ids in model.encode([word[1:] for word in words.to_pylist()], num_threads=1)]
                sizes = np.fromiter(map(len, codes), np.int64, len(codes))
                pieces = np.fromiter(chain.from_iterable(codes), np.int64, sizes.sum())
                counts += np.bincount(pieces, np.repeat(often, sizes), len(counts)).astype(np.int64)
        yield released(pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["piece", "n"]))

    found = docs.select(text_col).mapInArrow(run, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n").alias("n")).orderBy("piece").collect()
    return array("q", [row["n"] for row in found]).tobytes()


def best_segmentations(word: str, vocabulary: Vocabulary, n: int) -> list[tuple[float, tuple[int, ...]]]:
    """At most ``n`` (score, ids) of one word, best first; ties go to the smaller ids."""
    find, size = vocabulary.steps.get, len(word)
    forward = [0.0] + [-math.inf] * size
    arcs: list[list] = [[] for _ in range(size + 1)]
    for i in range(size):
        so_far = forward[i]
        for j in range(i + 1, size + 1):
            found = find(word[i:j], False)
            if not found and j == i + 1:
                ids = tuple(vocabulary.byte_ids[b] for b in word[i].encode("utf-8"))
                arc = (vocabulary.byte_score * len(ids), ids)
            else:
                arc = found
            if arc:
                arcs[j].append((i, *arc))
                if so_far + arc[0] > forward[j]:
                    forward[j] = so_far + arc[0]
            if found is False:
                break
    results, agenda = [], [(-forward[size], (), size, 0.0)]
    while agenda and len(results) < n:
        bound, ids, at, behind = heapq.heappop(agenda)
        if not at:
            results.append((-bound, ids))
            continue
        for i, score, part in arcs[at]:
            heapq.heappush(agenda, (-(forward[i] + score + behind), part + ids, i, score + behind))
    return results


def _search_block(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every word: its best score, what the second choice costs, and the number of pieces; then the ids of all words."""
    keys, scores, ids = vocabulary.tree
    sizes = pc.utf8_length(words).to_numpy()
    short = pc.if_else(pa.array(sizes > _LONG_WORD), "", words)
    sizes = np.where(sizes > _LONG_WORD, 0, sizes)
    ends = np.cumsum(sizes + 1) - 1
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(short)], pa.int32()), short), " ")[0].as_py() + " "
    text = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
    text[ends] = _NO_CHAR
    left = (np.repeat(ends, sizes + 1) - np.arange(len(text))).astype(np.uint8)
    # The pieces of one, two, ... characters that start anywhere, by how many characters are left in the word.
    at, node, pieces = np.arange(len(text)), 0, []
    while len(at):
        wanted = node << _CHAR_BITS | text[at + len(pieces)]
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        hit = keys[place] == wanted
        at, node = at[hit], place[hit] + 1
        whole = np.flatnonzero(scores[node] > -math.inf)
        whole = whole[np.argsort(left[at[whole]], kind="stable")]
        pieces.append((at[whole], node[whole], scores[node[whole]], np.searchsorted(left[at[whole]], np.arange(_LONG_WORD + 2)).tolist()))
    # The two best scores from every character to the end of its word, last characters first.
    best, second = np.full(len(text), -math.inf), np.full(len(text), -math.inf)
    step, taken = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
    best[ends] = 0
    for now in range(1, sizes.max() + 1):
        for length, (starts, nodes, own, bounds) in enumerate(pieces[:now], 1):
            part = slice(bounds[now], bounds[now + 1])
            here, old = starts[part], best[starts[part]]
            new = own[part] + best[here + length]
            second[here] = np.maximum(np.maximum(second[here], own[part] + second[here + length]), np.minimum(old, new))
            best[here] = np.maximum(old, new)
            better = new > old
            step[here[better]], taken[here[better]] = length, nodes[part][better]
    starts = ends - sizes
    total, gaps = best[starts], np.full(len(words), math.inf)
    np.subtract(total, second[starts], out=gaps, where=second[starts] > -math.inf)
    # Choices that are equal but for rounding, characters that become several bytes, and long words.
    alone = {i: best_segmentations(words[i].as_py(), vocabulary, 2) for i in np.flatnonzero((gaps < _TIE) | (total == -math.inf) | (sizes == 0)).tolist()}
    for i, found in alone.items():
        total[i], gaps[i] = found[0][0], found[0][0] - found[1][0] if len(found) > 1 else math.inf
    word, steps, lengths = np.setdiff1d(np.arange(len(words)), list(alone)), [], np.zeros(len(words), np.int64)
    at = starts[word]
    while len(word):
        steps.append((word, ids[taken[at]]))
        lengths[word] += 1
        at = at + step[at]
        word, at = word[at < ends[word]], at[at < ends[word]]
    for i, found in alone.items():
        lengths[i] = len(found[0][1])
    first = np.cumsum(lengths) - lengths
    codes = np.zeros(lengths.sum(), np.uint32)
    for nth, (word, found) in enumerate(steps):
        codes[first[word] + nth] = found
    for i, found in alone.items():
        codes[first[i]:first[i] + lengths[i]] = found[0][1]
    return total, gaps, lengths, codes


def search_words(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Of every word: its best score, what the second choice costs, and the ids of the best."""
    block = np.cumsum(np.minimum(pc.utf8_length(words).to_numpy(), _LONG_WORD) + 1) // _BLOCK_CHARS
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(words)]
    total, gaps, lengths, codes = map(np.concatenate, zip(*(_search_block(words[a:b], vocabulary) for a, b in zip(edges, edges[1:]))))
    return total, gaps, pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(codes))


class Segmenter:
    """n-best segmentations of whole texts."""

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n = vocabulary, n

    def __call__(self, text: str) -> list[tuple[float, bytes]]:
        """At most ``n`` (score, ids as little-endian 32-bit integers), best first."""
        return next(self.segment_all(pa.array([text], pa.string())))

    def segment_all(self, texts: pa.Array) -> Iterator[list[tuple[float, bytes]]]:
        """The segmentations of every text. A null or empty one has a single segmentation without pieces."""
        words, starts, numbers = cut_words(texts)
        scores, gaps, codes = search_words(words, self.vocabulary)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(codes).to_numpy()[numbers])]) * 4
        ids = memoryview(codes.take(pa.array(numbers)).flatten().to_numpy()).cast("B")
        choices = lru_cache(maxsize=None)(lambda word: best_segmentations(words[word].as_py(), self.vocabulary, self.n))
        for first, after in zip(starts.tolist(), starts[1:].tolist()):
            mine = numbers[first:after]
            costs = gaps[mine]
            open_to_change = np.argpartition(costs, self.n - 2)[:self.n - 1] if 1 < self.n <= len(costs) else np.arange(len(costs) if self.n > 1 else 0)
            changes = [(0.0, ())]
            for at in sorted(open_to_change.tolist()):
                if costs[at] == math.inf:
                    continue
                found = choices(int(mine[at]))
                options = [(found[0][0] - s, ((first + at, ids),) if k else ()) for k, (s, ids) in enumerate(found)]
                changes = heapq.nsmallest(self.n, ((a + b, x + y) for a, x in changes for b, y in options))
            total, results = float(scores[mine].sum()), []
            for loss, change in changes:
                parts, done = [], ends[first]
                for at, other in change:
                    parts += [ids[done:ends[at]], array("I", other)]
                    done = ends[at + 1]
                results.append((total - loss, b"".join([*parts, ids[done:ends[after]]])))
            yield results


def segment_texts(docs: DataFrame, model_path: str | None = None, n: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, rank, score, ids BINARY)``: the ``n`` best segmentations of every text, fewer if it has fewer.

    A null or empty text has one segmentation without pieces. The model is
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` unless a path is
    given. It has no probabilities, so these follow from how often its own
    encoding of ``docs`` uses each piece. On sample prose the best segmentation is then
    the model's own encoding for 84 % of the running words.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    counts = piece_counts(docs, model_path, text_col) or None
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        segmenter = Segmenter(_vocabulary(model_path, counts), n)
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            rows, size = [], 0
            for i, (key, found) in enumerate(zip(part.column(0), segmenter.segment_all(part.column(1)))):
                rows += [(key.as_py(), rank, score, ids) for rank, (score, ids) in enumerate(found, 1)]
                size += sum(len(ids) for _, ids in found)
                if size > _BATCH_BYTES or i == len(part) - 1:
                    types = [part.schema.field(0).type, pa.int32(), pa.float64(), pa.binary()]
                    out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["id", "rank", "score", "ids"])
                    rows, size = [], 0
                    yield released(out)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {id_type}, rank int, score double, ids binary")


def decode_texts(rows: DataFrame, model_path: str | None = None, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text that their ids stand for in place of the ids, which are little-endian 32-bit integers.

    Null ids give a null text. The vocabulary writes spaces as ``▁``, so a ``▁``
    of the original text comes back as a space. The model is the one of ``segment_texts``.
    """
    others = [f for f in rows.schema.fields if f.name != ids_col]
    schema = T.StructType([*others, T.StructField(text_col, T.StringType())])

    def run(batches):
        vocabulary = _vocabulary(model_path)
        for batch in batches:
            codes, size, first = [], 0, 0
            for after, value in enumerate(batch.column(len(others)), 1):
                codes.append(value.as_py())
                size += len(codes[-1] or b"")
                if size > _BATCH_BYTES or after == len(batch):
                    done = batch.slice(first, after - first)
                    out = pa.RecordBatch.from_arrays([*done.columns[:-1], vocabulary.decode_all(codes)], schema.names)
                    codes, size, first = [], 0, after
                    yield released(out)

    return rows.select(*[F.col(f"`{f.name}`") for f in others], F.col(f"`{ids_col}`")).mapInArrow(run, schema)
