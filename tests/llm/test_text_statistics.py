"""Filter audits, fill-in-the-middle texts and token counts against plain Python, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trisketch.llm import jobs
from trisketch.llm.fill_in_middle import fill_in_middle, restore_texts
from trisketch.llm.filter_audit import audit_orders, failing_unions, merged
from trisketch.llm.token_counts import longest_prefix, prefix_token_counts, token_total

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TOKENS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_texts(n):
    draw = random.Random(n)
    texts = [None, "", " ", "\n\t x", "x ", "<P>a b", "a <M", ">b c", "a b   c", "é𐍈 ▁x", "$", "ABC def", "<0x0A> </s>", "\0 a"]
    while len(texts) < n:
        words = [draw.choice(["the", "Thing", "é𐍈", "ab,", "<", "XY", "c|d"] if draw.random() < 0.3 else ["one", "two", "three"]) + draw.choice(["", "s", "ing"])
                 for _ in range(draw.randint(1, 90))]
        texts.append(draw.choice([" ", "  ", "\n"]).join(words) + draw.choice(["", " "]))
        if draw.random() < 0.3:
            texts.append(draw.choice(texts))
    return texts[:n]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with copies, missing sources and columns named like those that the operators use."""
    path = tmp_path_factory.mktemp("texts")
    rows = [(i * 7 % 211, t, [None, "", "a", "a", "a", "b"][i % 6], "x", 1) for i, t in enumerate(made_up_texts(200))]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, counts string, part int").write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 150)] + [(500, 1, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path), rows, {i: (q, t) for i, q, t in labels}


def fails(doc_id, text, rows):
    text = text or ""
    words = WORDS.findall(text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any(r[0] < doc_id and (r[1] or "") == text for r in rows)}


def test_filter_interactions_match_applying_every_order(spark, folder):
    path, rows, labels = folder
    failing = {r[0]: {f for f, bad in fails(r[0], r[1], rows).items() if bad} for r in rows}
    want, shapley = {}, {}
    for part in {r[2] or "" for r in rows}:
        ids = [r[0] for r in rows if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failing[i]}
                left -= gone
                all_failing = {i for i in ids if f in failing[i]}
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(all_failing) - len(gone), sum(failing[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone))
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.filter_interactions(spark, path).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_audit_counts_repeated_and_missing_ids_row_by_row(spark):
    rows = spark.createDataFrame([(None, "p", True, None), (1, "p", True, True), (1, "p", True, True), (2, None, False, True)], "id int, part string, x boolean, y boolean")
    report = audit_orders(failing_unions(rows, ["x", "y"], [], "part", "id"), ["x", "y"], [])
    got = {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["unique_fails"]) for r in report.collect()}
    assert got["p", "xy", 1] == (0, 3, 0, 1) and got["p", "yx", 1] == (1, 2, 0, 0) and got["p", "yx", 2] == (0, 1, 2, 1)
    assert got["", "xy", 2] == (0, 1, 0, 1) and len(got) == 8
    assert failing_unions(rows.where("false"), ["x", "y"], [], "part", "id").count() == 0


def test_merged_lists_are_their_union():
    draw = random.Random(4)
    for _ in range(300):
        lists = [sorted(draw.sample(range(draw.choice([30, 400])), draw.randint(0, 25))) for _ in range(draw.randint(0, 5))]
        assert merged(lists) == sorted(set().union(*lists))


def rearranged(doc_id, text):
    text = text or ""
    tokens = TOKENS.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    one, two = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:one]), "".join(tokens[one:two]), "".join(tokens[two:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_to_the_end_and_back(spark, folder):
    path, rows, _ = folder
    made = fill_in_middle(spark.read.parquet(f"{path}/documents.parquet"))
    got = {r["id"]: tuple(r[1:]) for r in made.collect()}
    assert got == {r[0]: rearranged(*r[:2]) for r in rows} and {g[1] for g in got.values()} == {"plain", "spm", "psm"}
    assert {r["id"]: r["text"] for r in restore_texts(made).collect()} == {r[0]: r[1] or "" for r in rows}
    digests = {r["doc_id"]: r for r in jobs.middle_texts(spark, path).collect()}
    for doc_id, text, *_ in rows:
        r, want = digests[doc_id], rearranged(doc_id, text)
        assert r["output_sha256"] == hashlib.sha256(want[-1].encode()).hexdigest() and r["restored_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"]) == want[:4]


def test_one_very_long_text_beside_short_ones(spark):
    long = "word é " * 400_000
    docs = spark.createDataFrame([(1, "a b"), (2, long), (3, "c"), (4, None), (None, long)], "doc_id int, text string")
    made = fill_in_middle(docs, percent=100)
    assert restore_texts(made).where(F.sha2("text", 256) == hashlib.sha256(long.encode()).hexdigest()).count() == 2
    counts = prefix_token_counts(docs).select("id", token_total(F.col("counts")).alias("n")).collect()
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert sorted(r["n"] for r in counts) == sorted(len(model.encode(t)) for t in ["a b", long, "c", "", long])
    assert fill_in_middle(docs.where("false")).count() == 0 and prefix_token_counts(docs.where("false")).count() == 0


def test_every_prefix_has_the_count_of_the_model(spark, folder):
    path, rows, _ = folder
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{path}/documents.parquet")
    counted = prefix_token_counts(docs).select("id", "counts", longest_prefix(F.col("counts"), 9).alias("fits"))
    got = {r["id"]: r for r in counted.collect()}
    for doc_id, text, *_ in rows:
        want = [len(ids) for ids in model.encode([(text or "")[:k] for k in range(len(text or "") + 1)])]
        assert got[doc_id]["counts"] == want and got[doc_id]["fits"] == max(k for k, n in enumerate(want) if n <= 9)
    report = {r["doc_id"]: tuple(r[1:4]) for r in jobs.token_counts(spark, path, budget=20).collect()}
    assert report == {r[0]: (len((r[1] or "").encode()), len(n := model.encode(r[1] or "")), len(n) > 20) for r in rows}
