"""Text operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from array import array

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trisketch.llm import segmentation
from trisketch.llm.jobs import text_segmentations
from trisketch.llm.packing import binary_pieces, pack_documents
from trisketch.llm.quality_rules import fit_rules, labelled_sample
from trisketch.llm.secret_scan import RULES, SecretRule, find_secrets, mask_secrets
from trisketch.llm.segmentation import Segmenter, Vocabulary, best_segmentations, decode_texts, piece_counts, segment_texts
from trisketch.llm.simhash import simhash_groups
from trisketch.llm.suffix_dedup import remove_repeats

SCHEMA = "doc_id bigint, text string, rows string, size string, blob string"
# Made up for these tests; none of them opens anything.
SECRETS = [
    "password = abcdefgh1 and Token:'short' API_KEY=\"0123456789abcdef\"", "token=secret: abcdefghijk", "é𐍈 AKIAABCDEFGHIJKL AKIAAB",
    "0123456789abcdef0123456789abcdef0 secret=0123456789abcdef0123456789abcdef", "", None, "password password=password=12345678",
]


def docs(spark, texts, ids=None):
    """Rows whose other columns have names that the operators use inside."""
    return spark.createDataFrame([(i, t, "r", "s", "b") for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def spans(text):
    text, found = text or "", []
    for nth, (kind, pattern, group, least) in enumerate([
        ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32),
    ]):
        found += [(m.start(), nth, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def test_secrets_are_found_in_every_path_and_scanned_once(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = docs(spark, SECRETS[:4])
    assert {r["id"]: [tuple(s) for s in r["secrets"]] for r in find_secrets(first, ledger=ledger).collect()} == {i: spans(t) for i, t in enumerate(SECRETS[:4])}
    everything = docs(spark, SECRETS + SECRETS + [SECRETS[0]], [*range(14), 3])
    got = sorted((r["id"], [tuple(s) for s in r["secrets"]]) for r in find_secrets(everything, ledger=ledger).collect())
    assert got == sorted((i, spans(t)) for i, t in zip([*range(14), 3], SECRETS + SECRETS + [SECRETS[0]]))
    scanned = spark.read.parquet(ledger + "/scanned")
    assert scanned.count() == scanned.select("blob").distinct().count() == 6
    find_secrets(everything, ledger=ledger, rules=(*RULES, SecretRule("word", "shor+t")))
    again = spark.read.parquet(ledger + "/scanned").where(F.array_contains("rules", "word:1"))
    assert [r["rules"] for r in again.collect()] == [["word:1"]] * 6


def test_masked_texts_hold_no_secret(spark):
    masked = {r["doc_id"]: r["text"] for r in mask_secrets(docs(spark, SECRETS)).collect()}
    assert masked[0] == "[secret] and Token:'short' [secret]\"" and masked[5] is None and masked[1] == SECRETS[1]
    assert masked[3] == "[secret] [secret]"
    assert all(not spans(t) for t in masked.values())
    assert mask_secrets(docs(spark, [])).count() == 0


@pytest.mark.parametrize("sizes", [{}, {"piece_bytes": 300, "bucket_bytes": 200, "split_above": 1}])
def test_later_copies_are_cut(spark, sizes):
    draw = random.Random(3)
    passages = ["".join(draw.choice("abé𐍈 ") for _ in range(draw.randint(20, 90))) for _ in range(8)]
    texts = ["".join(draw.choice(passages) for _ in range(draw.randint(0, 5))) for _ in range(40)] + [None, "", "x" * 300, "x" * 60]
    ids = [draw.randint(-5, 60) for _ in texts]
    seen: dict[bytes, int] = {}
    data = [(i, (t or "").encode()) for i, t in zip(ids, texts)]
    for i, t in data:
        for at in range(len(t) - 49):
            seen[t[at:at + 50]] = min(i, seen.get(t[at:at + 50], i))
    want = []
    for i, t in data:
        gone = {b for at in range(len(t) - 49) if seen[t[at:at + 50]] < i for b in range(at, at + 50)}
        want.append((i, len(t), len([b for b in gone if b - 1 not in gone]), bytes(c for b, c in enumerate(t) if b not in gone)))
    got = [(r["doc_id"], r["n_bytes"], len(r["removed"]), bytes(r["kept"])) for r in remove_repeats(docs(spark, texts, ids), **sizes).collect()]
    assert sorted(got) == sorted(want)
    assert remove_repeats(docs(spark, [])).count() == 0


def test_rulers_that_differ_inside_are_no_copies(spark):
    # Which anchor a run has depends on hashes; some of these many rulers are one run each.
    rulers = [(c * 70 + "!" + c * 70, c * 70 + "?" + c * 70) for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    out = remove_repeats(docs(spark, [t for pair in rulers for t in pair]).coalesce(1)).collect()
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in out}
    assert [kept[i] for i in range(1, len(kept), 2)] == ["?"] * len(rulers)


def simple_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    draw = random.Random(5)
    base = [[f"Wörd{draw.randint(0, 99)}" for _ in range(200)] for _ in range(4)]
    texts = [None, "", " \t", "one", "One two", "ein\u00a0zwei drei"]
    for words in base * 10:
        words = words.copy()
        words[draw.randrange(200)] = "x"
        texts.append(" ".join(words))
    prints = [simple_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = sorted((r["id"], r["fingerprint"] % 2 ** 64, r["component"]) for r in simhash_groups(docs(spark, texts)).collect())
    assert got == [(i, p, g) for i, (p, g) in enumerate(zip(prints, group))]
    assert len(set(group)) < len(set(prints)) < len(texts)
    assert simhash_groups(docs(spark, [])).count() == 0


def test_pieces_are_powers_of_two_and_hold_every_token(spark):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Hello, WORLD's  end\u00a0é — ΣΑΣ İx 12\n" * 900, "a", "\u0301x e\u0301", "a",
             "x<|endoftext|>!! <|ENDOFTEXT|> it's!! ÀÉ×÷... éa\u2026### 'S! don't' 12ab! \u00aa\u00ba"]
    got: dict[int, list] = {}
    for r in sorted(pack_documents(docs(spark, texts)).collect(), key=lambda r: (r["id"], r["start"])):
        got.setdefault(r["id"], []).append(r)
    assert len({r["sequence_id"] for rows in got.values() for r in rows}) == sum(map(len, got.values()))
    for i, text in enumerate(texts):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]
        assert b"".join(bytes(r["tokens"]) for r in got[i]) == array("I", ids).tobytes()
        assert [r["length"] for r in got[i]] == binary_pieces(len(ids)) and all(r["doc_tokens"] == len(ids) for r in got[i])
    assert binary_pieces(10_001) == [4096, 4096, 1024, 512, 256, 16, 1]


def test_segmentations_are_the_best_and_decode_to_the_text(spark):
    import os

    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def scores(word):
        if not word:
            return [0.0]
        found = []
        for j in range(1, len(word) + 1):
            piece = vocabulary.pieces.get(word[:j])
            if piece or j == 1:
                own = piece[0] if piece else vocabulary.byte_score * len(word[0].encode())
                found += [own + s for s in scores(word[j:])]
        return found

    for text in ["the house  is\non €𐍈", "a", "thereouing athe"]:
        got = Segmenter(vocabulary, 4)(text)
        assert np.allclose([s for s, _ in got], sorted(scores("▁" + text.replace(" ", "▁")), reverse=True)[:4])
        assert {vocabulary.decode(np.frombuffer(ids, "<u4").tolist()) for _, ids in got} == {text}
    rows = segment_texts(docs(spark, [None, "", "a b"])).collect()
    assert {(r["id"], r["rank"]) for r in rows} >= {(0, 1), (1, 1), (2, 1), (2, 2)}


def test_distinct_words_are_searched_together(monkeypatch):
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(5)
    words = ["".join(draw.choices(["th", "er", "ou", "ing", "st", "a", "é", ".", "\n"], k=draw.randint(1, 6))) for _ in range(3000)]
    texts = [" ".join(words), None, "", " ", "a\0b  €𐍈 " + "long" * 40, "▁ x ▁▁"]
    alone = []

    def search(word, *rest):
        alone.append(word)
        return best_segmentations(word, *rest)

    monkeypatch.setattr(segmentation, "best_segmentations", search)
    monkeypatch.setattr(segmentation, "_BLOCK_CHARS", 5000)
    found = list(Segmenter(vocabulary, 3).segment_all(pa.array(texts)))
    assert len(alone) < len(set(words)) / 2
    for text, got in zip(texts, found):
        shown = "▁" + text.replace(" ", "▁") if text else ""
        best = [best_segmentations(word, vocabulary, 2) for word in re.findall("▁+[^▁]*", shown)]
        assert got[0][1] == b"".join(array("I", b[0][1]).tobytes() for b in best)
        assert np.isclose(got[0][0], sum(b[0][0] for b in best))
        if len(got) > 1:
            assert np.isclose(got[0][0] - got[1][0], min(b[0][0] - b[1][0] for b in best if len(b) > 1))
        assert all(vocabulary.decode(np.frombuffer(ids, "<u4").tolist()) == (text or "").replace("▁", " ") for _, ids in got)


def test_stored_segmentations_decode_to_the_texts(spark, tmp_path):
    texts = ["the house  is\non €𐍈", "", " a b ", "x\ufffd\u00a0é"]
    table = docs(spark, texts)
    decoded = decode_texts(segment_texts(table)).collect()
    assert {r["id"] for r in decoded} == set(range(len(texts))) and all(r["text"] == texts[r["id"]] for r in decoded)
    assert decode_texts(spark.createDataFrame([(1, None)], "id int, ids binary")).first()["text"] is None
    table.write.parquet(str(tmp_path / "documents.parquet"))
    found = text_segmentations(spark, str(tmp_path)).collect()
    assert len(found) == len(decoded) and all(r["text_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest() for r in found)


def test_quality_rules_on_held_out_texts(spark):
    draw = random.Random(9)
    # Made up: half ordinary sentences, half shouted noise.
    good = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(500)]
    texts = [" ".join(draw.choices(good, k=80)) + "." if i % 2 else "BUY!!! $$$ " * draw.randint(3, 40) for i in range(240)] + ["", None]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(7, None)], "doc_id bigint, label int")
    model = fit_rules(labelled_sample(table, labels))
    scores = {r["doc_id"]: r["s"] for r in table.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(200, 240)) and all(0 <= s <= 1 for s in scores.values())
    nothing = fit_rules(labelled_sample(table, labels.where("false")))
    assert table.select(nothing.score(F.col("text"))).first()[0] == 0.5


def test_pieces_are_counted_in_every_text(spark):
    texts = [None, "", " ", "a ", "  two  spaces  ", "tab\tand\nline \u00e9\u4e2d"] + [f"text number {i}" for i in range(6000)]
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = np.bincount([piece for text in texts for piece in model.encode(text or "")], minlength=model.get_piece_size())
    assert np.array_equal(np.frombuffer(piece_counts(docs(spark, texts)), np.int64), want)
