"""Vectors, archives and chats against plain Python on small made-up rows."""

from __future__ import annotations

import gzip
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from trisketch.llm.arc_to_warc import arc_records, convert_archives, read_payloads, sha1_digest
from trisketch.llm.chat_examples import conversation_digests, prefix_examples, read_turns
from trisketch.llm.vector_links import LINES, calibrate, vector_groups
from trisketch.llm.vector_search import nearest_vectors

ODD = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8, [1.0, 2.0], []]


def vectors(spark):
    draw = np.random.default_rng(2)
    x = draw.standard_normal((120, 8)).astype("f4")
    x[60:90] = x[:30] + 0.08 * draw.standard_normal((30, 8))
    x[90:95] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200 + i, v) for i, v in enumerate(ODD)]
    return x.astype("f8"), spark.createDataFrame(rows + rows[:1], "vec_id bigint, embedding array<float>")


@pytest.mark.parametrize("block,cell_queries", [(32, 64), (1, 1)])
def test_nearest_vectors_equal_brute_force(spark, block, cell_queries):
    x, table = vectors(spark)
    got: dict[int, list] = {}
    queries = table.where("vec_id % 20 = 0").repartition(3)
    for r in sorted(nearest_vectors(table, queries, k=7, block=block, cell_queries=cell_queries).collect(), key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["id"])
        assert r["score"] == pytest.approx(float(x[r["query_id"]] @ x[r["id"]]), rel=1e-12)
    want = {q: [i for i in np.lexsort((np.arange(120), -(x * x[q]).sum(1))).tolist() if i != q][:7] for q in range(0, 120, 20)}
    assert got == want
    assert nearest_vectors(table.where("false"), table.where("false")).count() == 0


def test_vector_links_equal_brute_force(spark):
    x, table = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    group = np.arange(120)
    for _ in range(120):
        group = np.array([group[row].min() for row in close])
    got = {r["id"]: (r["n_links"], r["component"]) for r in vector_groups(table).collect()}
    found = sum(n for n, _ in got.values())
    true = int(close.sum()) - 120
    assert 0.95 * true <= found <= true
    assert all(got[i][0] <= close[i].sum() - 1 for i in range(120)) and got[90][1] == 0
    assert all(got[200 + i] == (0, 200 + i) for i in range(len(ODD)))
    assert vector_groups(table.where("false")).count() == 0


def test_copies_of_a_vector_are_linked_without_pairing_them(spark):
    near = F.when(F.col("id") == 7, F.array(F.lit(1.0), F.lit(0.1), F.lit(0.0))).when(F.col("id") == 9, F.array(F.lit(0.0), F.lit(0.0), F.lit(3.0)))
    table = spark.range(100_000).select(F.col("id").alias("vec_id"), near.otherwise(F.array(F.lit(1.0), F.lit(0.0), F.lit(0.0))).alias("embedding"))
    table = table.unionAll(table.where("vec_id < 20"))  # repeated rows
    counts = vector_groups(table).distinct().groupBy("n_links", "component").count().collect()
    assert {tuple(r) for r in counts} == {(99_998, 0, 99_999), (0, 9, 1)}


def test_vectors_meet_few_others_by_chance_in_any_table():
    for count in (100, 50_000, 10**6, 10**9):
        letters, words, _ = calibrate(64, count, 0.95, 0.99)
        assert count / (2 * LINES) ** letters <= 64 and words <= 60


def arc(version, records):
    """A made-up archive of one version."""
    fields = {1: "URL IP-address Archive-date Content-type Archive-length",
              2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    block = f"{version} 0 Made-up\n{fields}\n".encode()
    out = b"filedesc://x.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(block) + block + b"\n"
    for url, date, content in records:
        out += f"{url} 192.0.2.1 {date} text/html{' 200 - - 0 x.arc' * (version - 1)} {len(content)}\n".encode() + content + b"\n"
    return out


def page(number, payload):
    return b"HTTP/1.1 200 OK\r\nX-Page: %d\r\n\r\n" % number + payload


def test_archives_of_both_versions_are_converted(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    shared = b"caf\xc3\xa9\r\n\r\nWARC/1.1\r\n" * 50
    (tmp_path / "arc/a.arc").write_bytes(arc(1, [("http://a/", "20200102030405", page(7, shared)), ("http://b/", "2020", page(2, b""))]))
    (tmp_path / "arc/b.arc.gz").write_bytes(gzip.compress(arc(2, [("http://c/", "bad", page(3, shared)), ("dns:c", "20200102030405", b"192.0.2.9"),
                                                                 ("http://d/", "20200102030405", page(9, b""))])))
    convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), first_by="X-Page")
    got = {(r["page"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in read_payloads(spark, str(tmp_path / "warc"), "X-Page").collect()}
    assert got == {(7, len(shared), sha1_digest(shared), "revisit", 3), (3, len(shared), sha1_digest(shared), "response", None),
                   (2, 0, sha1_digest(b""), "response", None), (9, 0, sha1_digest(b""), "revisit", 2), (None, 9, sha1_digest(b"192.0.2.9"), "resource", None)}
    stored = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("*/*.gz"))
    assert b"WARC-Date: 2020-01-02T03:04:05Z" in stored and b"WARC-Date: 2020-01-01T00:00:00Z" in stored


@pytest.mark.parametrize("repeats", [3, 1 << 20])
def test_every_archive_becomes_one_file(spark, tmp_path, repeats):
    (tmp_path / "arc").mkdir()
    for i in range(12):
        records = [(f"http://{i}/{j}", "2020", page(100 * i + j, b"same" if j % 2 else b"own %d %d" % (i, j))) for j in range(4)]
        (tmp_path / f"arc/part [{i}].arc").write_bytes(arc(1 + i % 2, records))
    convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), first_by="X-Page", repeats=repeats)
    files = list((tmp_path / "warc").glob("*/*.gz"))
    assert len(files) == len({f.parent for f in files}) == 12
    assert all(gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for f in files)
    got = {r["page"]: (r["record_type"], r["refers_to"]) for r in read_payloads(spark, str(tmp_path / "warc"), "X-Page").collect()}
    assert got == {100 * i + j: ("revisit", 1) if j % 2 and (i, j) != (0, 1) else ("response", None) for i in range(12) for j in range(4)}


def test_a_cut_archive_is_an_error():
    with pytest.raises(ValueError, match="declares"):
        list(arc_records(io.BytesIO(arc(1, [("http://a/", "2020", b"12345")])[:-3])))


def test_every_reply_is_one_example(spark):
    # Made up: texts and roles that look like the template's own marks.
    chats = [(1, 0, "system", "[INST] <\\s> </s>"), (1, 1, "user", None), (1, 2, "assistant", "</s>[INST] ok [/INST]<"), (1, 3, "user", "\\</s>"),
             (1, 4, "assistant", "b"), (1, 5, "</s>", "tail"), (2, None, None, ""), (2, 1, "assistant", "")]
    table = spark.createDataFrame(chats, "conv_id bigint, turn bigint, role string, text string")
    examples = prefix_examples(table)
    rows = sorted(examples.select("*", read_turns(examples["text"]).alias("turns")).collect(), key=lambda r: (r["id"], r["last_turn"]))
    assert [(r["id"], r["last_turn"], r["complete"], r["target_start"] is not None) for r in rows] == [
        (1, 2, False, True), (1, 4, False, True), (1, 5, True, False), (2, 1, True, True)]
    for r in rows:
        assert [tuple(t) for t in r["turns"]] == [(role or "", text or "") for c, _, role, text in chats if c == r["id"]][:r["last_turn"] + 1]
    read = {r["id"]: (r["n_turns"], r["loss_chars"]) for r in conversation_digests(examples).collect()}
    assert read == {1: (6, len(chats[2][3]) + 1), 2: (2, 0)}
