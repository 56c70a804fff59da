"""Stages from documents to training sequences on small made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, n_chars int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)


def words(seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(40))


def test_missing_and_repeated_ids_lose_no_text(spark):
    a, b, c, d, e = map(words, range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (None, d), (9, e), (8, e), (None, e)]
    out = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "")
    assert out.columns == ["doc_id", "text", "n_chars"]
    assert sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (8, e)], key=str)


def test_passages_are_cut_between_rows_that_share_an_id(spark):
    a, b = words(5)[:100], words(6)[:100]
    rows = [(7, a + "1"), (7, "2" + a), (None, b + "3"), (None, "4" + b), (None, "5" + a)]
    for parts in (1, 5):
        out = corpus_pipeline.cut_repeated_passages(spark, documents(spark, rows).repartition(parts), "").collect()
        texts = sorted(r["text"] for r in out)
        assert len(texts) == 5 and sum(a in t for t in texts) == sum(b in t for t in texts) == 1
        assert sum(map(len, texts)) == 205 and all(r["doc_id"] == 7 for r in out if a in r["text"])


def test_only_characters_split_by_a_cut_go(spark):
    # Made up: U+FFFD stands in the texts themselves. The passage ends, and another begins, inside a character.
    a, b = words(7)[:100], words(8)[:100]
    rows = [(1, "x\ufffdy"), (2, a + "é\ufffd"), (3, "\ufffd" + a + "è\ufffdz"), (4, "ũ" + b), (5, "\ufffdé" + b + "\ufffd")]
    out = corpus_pipeline.cut_repeated_passages(spark, documents(spark, rows), "").collect()
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in out}
    want = {1: "x\ufffdy", 2: a + "é\ufffd", 3: "\ufffd\ufffdz", 4: "ũ" + b, 5: "\ufffd\ufffd"}
    assert got == {i: (t, len(t)) for i, t in want.items()}


def test_columns_of_any_name_pass_through(spark):
    names = ["n_bytes", "kept", "removed", "_row", "_blob", "_secrets", "key", "secrets", "0"]
    secret = "password = abcdefgh1"  # made up; it opens nothing
    rows = [(i, words(i) + " " + secret, 1, *[f"{n}{i}" for n in names]) for i in range(4)] + [(9, None, None, *names)]
    docs = spark.createDataFrame(rows, SCHEMA + ", " + ", ".join(f"`{n}` string" for n in names))
    for _, stage in corpus_pipeline.STAGES[1:4]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert {tuple(r)[3:] for r in out.collect()} == {r[3:] for r in rows}
        assert stage(spark, docs.where("false"), "").count() == 0
    assert all(secret not in (r["text"] or "") for r in corpus_pipeline.hide_secrets(spark, docs, "").collect())


def test_a_whole_run_keeps_good_documents_once(spark, tmp_path):
    draw = random.Random(1)
    shared = words(99)
    # Made up: ordinary sentences, shouted noise, copies, and a passage that every fifth text holds.
    good = [" ".join(words(draw.random()) for _ in range(3)) + "." for _ in range(150)]
    texts = good + [good[0], good[1]] + ["BUY!!! $$$ " * draw.randint(3, 40) for _ in range(150)]
    rows = [(i, t + (" " + shared if i < 150 and i % 5 == 2 else "")) for i, t in enumerate(texts)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 152), 0) for i in range(302)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sizes = {}
    for r in pieces:
        sizes[r["id"]] = sizes.get(r["id"], 0) + r["length"]
    assert set(sizes) == set(range(150)) and all(r["doc_tokens"] == sizes[r["id"]] for r in pieces)
    # Only the first text keeps the shared passage, which has 40 words.
    with_it = sorted(sizes[i] for i in range(150) if i % 5 == 2)
    assert with_it[-1] == sizes[2]
