"""Exact token counts at every prefix of a text, for truncation and budgets without encoding again.

The encoding of a prefix is the encoding of a shorter one and one more piece. It
is the piece that the merges of the vocabulary leave apart from the piece in
front of it; only one does. So a pass over the characters gives the count of
every prefix from the counts before it.

No piece spans the start of a word, so each distinct word is counted once and
the counts of a text are those of its words, added up.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Bytes of remembered words and number of remembered pairs in one Python worker; characters counted at once.
_CACHE_BYTES = 128 << 20
_CACHED_PAIRS = 400_000
_BATCH_CHARS = 4 << 20


class PieceCounter:
    """Counts at every prefix of a text, from those of its words, which are kept as 32-bit integers.

    All words are forgotten when they take more than ``_CACHE_BYTES``. Characters
    without a piece of their own count as their UTF-8 bytes.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.names = ["", *map(model.id_to_piece, plain)]
        self.number = {piece: i for i, piece in enumerate(self.names) if i}
        if any(SPACE in p.lstrip(SPACE) for p in self.names):
            raise ValueError("a piece of this vocabulary spans the start of a word")
        # The lengths of the pieces that end with given characters, longest first.
        self.lengths: dict[str, list[int]] = {}
        for ending, length in sorted({(p[-3:], len(p)) for p in self.number}, key=lambda e: -e[1]):
            self.lengths.setdefault(ending, []).append(length)
        for ending, lengths in self.lengths.items():
            lengths += [n for n in (2, 1) if n < len(ending)]
        self.apart: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _meet(self, pair: int) -> bool:
        """Whether the model cuts the characters of two pieces into just these two.

        Nothing merges with the zero character, so what follows it is cut by itself.
        """
        left, right = self.names[pair >> 32], self.names[pair & 0xFFFFFFFF]
        if len(self.apart) >= _CACHED_PAIRS:
            self.apart.clear()
        after = self.model.encode(f"\0{left}{right}", out_type=str)[2:]
        self.apart[pair] = fits = after == ([left, right] if left else [right])
        return fits

    def _learn(self, words: set[str]):
        """Count every prefix of new words, in alphabetical order, so that a beginning shared with the last word is done."""
        number, apart, lengths = self.number.get, self.apart.get, self.lengths.get
        before, counts, last = "", array("i", [0]), [0]
        for word in sorted(words):
            same = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                same += 1
            del counts[same + 1:], last[same + 1:]
            before = word
            for end in range(same + 1, len(word) + 1):
                for length in lengths(word[end - 3 if end > 3 else 0:end], (2, 1)):
                    start = end - length
                    piece = start >= 0 and number(word[start:end])
                    if piece:
                        pair = last[start] << 32 | piece
                        fits = apart(pair)
                        if fits is None:
                            fits = self._meet(pair)
                        if fits:
                            counts.append(counts[start] + 1)
                            last.append(piece)
                            break
                else:  # a character that no piece holds; nothing merges with it
                    counts.append(counts[-1] + len(word[end - 1].encode("utf-8")))
                    last.append(0)
            self.known[word] = counts[1:].tobytes()
            self.size += 250 + 6 * len(word)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the number of tokens of its first 0, 1, 2, ... characters."""
        if self.size > _CACHE_BYTES:
            self.known.clear()
            self.size = 0
        cut = [_WORDS.findall(SPACE + text.replace(" ", SPACE)) for text in texts]
        self._learn(set().union(*cut).difference(self.known))
        return [self._add_up(words) for words in cut]

    def _add_up(self, words: list[str]) -> np.ndarray:
        counts = np.frombuffer(bytearray().join(map(self.known.__getitem__, words)), "<i4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        totals = counts[np.cumsum(lengths) - 1]
        counts += np.repeat(np.cumsum(totals, dtype=np.int32) - totals, lengths)
        counts[0] = 0  # the space that the model puts in front of a text is no text by itself
        return counts


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    """The counter of a model file; a Python worker keeps it from task to task."""
    return PieceCounter(path)


def prefix_token_counts(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, counts ARRAY<INT>)``: entry k is the number of tokens of the text's first k characters, from 0 to all.

    One row per row of ``docs``, whose other columns play no part; a null text
    counts as empty, with the single entry 0. Counts are those of the
    SentencePiece BPE model in ``model_path``, without begin and end tokens; the
    default is ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        counter = _counter(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for batch in batches:
            sizes, first = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(), 0
            while first < len(batch):
                n = max(1, int(np.searchsorted(np.cumsum(sizes[first:]), _BATCH_CHARS)))
                rows = batch.slice(first, n)
                found = counter([text or "" for text in rows.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([rows.column(0), lists], ["id", "counts"])
                first += n

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(run, f"id {id_type}, counts array<int>")


def token_total(counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(counts, -1).cast("bigint")


def longest_prefix(counts: Column, budget: int) -> Column:
    """The most characters that a text can keep within ``budget`` tokens.

    A longer prefix can have fewer tokens, so every prefix is looked at.
    """
    fitting = F.array_max(F.transform(counts, lambda n, k: F.when(n <= budget, k)))
    return F.when(token_total(counts) <= budget, F.size(counts) - 1).otherwise(fitting).cast("bigint")
