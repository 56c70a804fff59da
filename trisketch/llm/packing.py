"""Training sequences of power-of-two length that never cross documents.

Each document's tokens are cut into pieces whose lengths are powers of two: as
many of the longest as fit, then the binary digits of the rest. Every piece is
a sequence of its own, so nothing is padded and no sequence mixes documents;
equal lengths form a bucket that a trainer reads with a fixed batch shape.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_TEXT = 2
LONGEST = 4096
# Bytes that the remembered words of one Python worker may take.
_CACHE_BYTES = 96 << 20
_BATCH_BYTES = 16 << 20
_PUNCTUATION = string.punctuation.encode()
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies write bytes that do not print as the characters from U+0100 on, in order.
_BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordCodes(dict):
    """Token ids by word, as little-endian 32-bit integers; a word is encoded when it is first asked for.

    Words differ most in the punctuation that ends them, so that is looked up by
    itself. Plain Latin words skip the tokenizer's normalizing and splitting:
    they are one run of letters, which its model takes spelled in byte symbols.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.size = 0

    def __missing__(self, word: bytes) -> bytes:
        if self.size > _CACHE_BYTES:
            self.clear()
            self.size = 0
        self[word] = ids = self._encode(word)
        self.size += 180 + len(word) + len(ids)
        return ids

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if _LATIN_WORD.fullmatch(text):
            spelled = text.lower().encode("utf-8").decode("latin-1").translate(_BYTE_SYMBOLS)
            return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        stem = word.rstrip(_PUNCTUATION)
        if stem and stem != word and _LATIN_WORD.fullmatch(stem.decode("utf-8")):
            return self[stem] + self[word[len(stem):]]
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def word_codes(path: str) -> WordCodes:
    """The tokenizer in ``path`` with the words met so far; a Python worker keeps it from task to task."""
    from tokenizers import Tokenizer

    return WordCodes(Tokenizer.from_file(path))


def token_bytes(text: str, codes: WordCodes) -> bytes:
    """Ids of a whole text for a tokenizer that ignores case and drops white space.

    Such a tokenizer never merges across white space, so the ids of a text are
    those of its words in order. Only its special tokens, written <|...|>, mind the case.
    """
    line = text.encode("utf-8")
    return b"".join(map(codes.__getitem__, (line if b"<|" in line else line.lower()).split()))


def binary_pieces(length: int, longest: int = LONGEST) -> list[int]:
    """Power-of-two lengths, longest first, that add up to ``length``."""
    rest = length % longest
    return [longest] * (length // longest) + [1 << i for i in range(longest.bit_length() - 2, -1, -1) if rest >> i & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   longest: int = LONGEST, end_token: int = END_OF_TEXT) -> DataFrame:
    """One row per piece: ``id, start, length, tokens BINARY, doc_tokens, sequence_id``.

    ``tokens`` holds the piece's ids as little-endian unsigned 32-bit integers;
    ``end_token`` closes every document, so a null or empty text is that one
    token. ``sequence_id`` is unique per piece and follows the order of the input
    files, so a repeated task numbers its pieces the same way. The tokenizer file
    is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` unless a path is given.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["id", "start", "length", "tokens", "doc_tokens"]

    def run(batches):
        codes = word_codes(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        end = end_token.to_bytes(4, "little")
        for batch in batches:
            rows, size = [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                ids, at = token_bytes(text.as_py() or "", codes) + end, 0
                total = len(ids) // 4
                for length in binary_pieces(total, longest):
                    rows.append((key.as_py(), at, length, ids[4 * at:4 * (at + length)], total))
                    at += length
                size += len(ids)
                if size > _BATCH_BYTES:
                    yield _batch(rows, batch.schema.field(0).type, names)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, batch.schema.field(0).type, names)

    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, start bigint, length bigint, tokens binary, doc_tokens bigint")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def _batch(rows: list[tuple], id_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
