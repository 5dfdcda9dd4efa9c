"""Mixing, neighbours, chats and web archives on small rows, odd ones included."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from locusfold.llm import chats, mixing, neighbours, warc
from locusfold.session import work_path


def test_targets_by_hand(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 900), (None, 0)], "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(sizes, [5, 2, 1], 1.5, 2).collect()}
    # Of 3000 words a takes 200 and b 2000 at most; null has none; c gets the rest.
    assert found == pytest.approx({"a": 200, "b": 2800 * 2 / 3, "c": 2800 / 3, None: 0})


def test_mix_meets_targets_in_time_order(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 90 + 1).alias("n"), F.lit(1).alias("time"),
                                    F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "small").alias("source"))
    mixed = mixing.mix(docs, F.col("n"), [5, 2, 1], {5.0: [2, 1, 0]})
    rows = mixed.collect()
    times = [r.time for r in rows if r.time is not None]
    assert times == sorted(times) and all(0 <= t <= 1 for t in times) and {r.doc.doc_id for r in rows} == set(range(3000))
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.doc.source] += r.size * (r.copy is not None)
        target[r.doc.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 90 for s in target)
    early = np.mean([r.time < 0.5 for r in rows if r.doc.source == "big" and r.time is not None])
    assert abs(early - 0.75) < 0.03  # the area under a line from 2 to 0, up to the middle
    assert mixing.mix(docs.limit(0), F.col("n"), [1]).count() == 0


def test_source_without_words_is_not_drawn(spark):
    docs = spark.createDataFrame([(1, "empty", ""), (2, "empty", None), (3, "full", "a b c"), (4, "full", "")],
                                 "doc_id int, source string, text string")
    rows = mixing.mix(docs, mixing.word_count(F.col("text")), [5, 2, 1]).collect()
    assert {(r.doc.doc_id, r.target, r.copy, r.time) for r in rows if r.doc.source == "empty"} == {(1, 0, None, None), (2, 0, None, None)}
    assert {r.doc.doc_id for r in rows if r.copy is not None} == {3, 4}


def test_word_count(spark):
    texts = spark.createDataFrame([(None, 0), ("", 0), (" \n", 0), (" a\x0bb  c d ", 3)], "text string, n int")
    assert all(r.n == r.found for r in texts.withColumn("found", mixing.word_count(F.col("text"))).collect())


def test_neighbours_recall_and_order(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 16)).astype("f4")
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9010, [0.0] * 16), (9020, [float("nan")] * 16), (9030, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.search(vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    assert set(found) == set(range(0, 1500, 10))
    hits = 0
    for query, near in found.items():
        exact = np.sqrt(((x.astype(float) - x[query]) ** 2).sum(1))
        assert near == sorted(near) and all(s == pytest.approx(exact[v], abs=1e-12) and v != query for s, v in near)
        exact[query] = np.inf
        hits += len({v for _, v in near} & set(np.argsort(exact, kind="stable")[:10].tolist()))
    assert hits / (10 * len(found)) >= 0.9
    few = neighbours.search(vectors.filter("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in few} == {1, 2, 3} and len(few) == 3
    assert neighbours.search(vectors.limit(0), F.lit(True)).count() == 0


def test_neighbours_of_outlying_queries(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[:60] *= np.repeat([2, 3, 30], 20)[:, None]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = defaultdict(set)
    for r in neighbours.search(vectors, F.col("vec_id") < 60).collect():
        found[r.query_id].add(r.vec_id)
    assert all(len(found[query]) == 10 for query in range(60))
    for some in (range(20), range(20, 40), range(40, 60)):
        hits = [len(found[q] & set(np.argsort(np.linalg.norm(x - x[q], axis=1))[1:11].tolist())) for q in some]
        assert np.mean(hits) >= 9


def test_probe_order_is_by_score_without_contradictions():
    order = neighbours.probe_order(4, 40)
    assert order[0].tolist() == [8] * order.shape[1] and len({tuple(r) for r in order.tolist()}) == 40
    assert all(7 - r not in row for row in order.tolist() for r in row if r < 8)


def test_chats_come_back_as_they_were(spark):
    # Made up: texts that hold the format's own control strings.
    texts = ["plain", "<|turn|>user<|text|>x<|end|>", "stop<|end|> here", "a<|text|>b", "<|end|>", "<\\|end|>", "<\\\\|", "a <", "|>", "", None, "</s>[INST] ok [/INST]"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    rows += [(2, None, None, "late"), (2, 0, "a<|text|>b", "t"), (2, 0, "a<|text|>b", "t")]
    found = {r.conv_id: r for r in chats.read_chats(chats.format_chats(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r[2], r[3] or "") for r in rows[:len(texts)]]
    assert found[1].loss_text == "".join(t or "" for t in texts[1::2])
    assert [(t.role, t.text) for t in found[2].turns] == [("a<|text|>b", "t")] * 2 + [("", "late")]
    assert "<|turn|>user<|text|>plain<|end|>" in found[1].formatted
    assert all(found[1].formatted.count(control) == len(texts) for control in (chats.TURN, chats.TEXT, chats.END))


@pytest.mark.parametrize("split", [100, 1 << 20])
def test_archives_come_back_whole(spark, split):
    long, short = "x" * 1500 + "é", "short"
    rows = [(1, "http://a/ b\n", long), (2, None, long), (3, "u", short), (4, "u", short), (5, "u", None), (5, "u", None), (None, "u", long)]
    rows += [(100 + i, "u", f"page {i} " * (i * 20)) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    archives = warc.write_archives(pages, work_path(spark, "warc"))
    found = warc.read_archives(archives, split).collect()
    expected = sorted(("page:" + ("" if i is None else str(i)), len((t or "").encode()), hashlib.sha1((t or "").encode()).hexdigest(),
                       "revisit" if i == 1 else "response", "page:2" if i == 1 else "") for i, _, t in rows)
    assert sorted((r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or "") for r in found) == expected
    assert all(r.intact for r in found if r.record_type == "response")
    assert warc.read_archives(warc.write_archives(pages.limit(0), work_path(spark, "warc"))).count() == 0


def test_archives_of_other_writers(spark):
    # Records made up for the test, in the forms in which other writers leave them.
    import gzip
    import os
    import tempfile
    page = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello"
    sha1, base32 = hashlib.sha1(b"hello").hexdigest(), "VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"

    def record(kind, content, mime="application/http; msgtype=response", **headers):
        lines = [f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {mime}\r\nContent-Length: {len(content)}"]
        lines += [f"{name.replace('_', '-')}: {value}" for name, value in headers.items()]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n")
    digests = [f"sha1:{base32}", f"sha1:{base32.lower()}", f"sha1:{sha1.upper()}", "sha256:" + "ab" * 32, "md5:zz", "sha1:???", ""]
    records = [record("warcinfo", b"software: x\r\n\r\nformat: y", "application/warc-fields")]
    records += [record("response", page, WARC_Payload_Digest=d) for d in digests]
    records += [record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"), record("metadata", b"a: b", "application/warc-fields"),
                record("response", page.replace(b"5", b"five")), record("response", page)[:-30]]
    path = tempfile.mkdtemp(prefix="run-") + "/other.warc.gz"
    with open(path, "wb") as file:
        file.write(b"".join(records))
    archives = spark.createDataFrame([(f"file://{path}", os.path.getsize(path))], "path string, bytes bigint")
    found = sorted(warc.read_archives(archives, 100).collect(), key=lambda r: r.start)
    assert [r.record_type for r in found] == ["warcinfo", *["response"] * 7, "request", "metadata", "response"]
    assert [bytes(r.payload) for r in found] == [b"software: x\r\n\r\nformat: y", *[b"hello"] * 7, b"", b"a: b", b"hello"]
    assert all(r.intact and r.payload_digest == hashlib.sha1(bytes(r.payload)).hexdigest() for r in found)


@pytest.mark.parametrize("clustered", [True, False])
def test_few_pairs_are_compared(spark, monkeypatch, clustered):
    """Rows meet queries by cell: hardly any query needs a comparison with all rows, and none is lost."""
    monkeypatch.setattr(neighbours, "ROWS_EACH", 500)
    monkeypatch.setattr(neighbours, "QUERIES_EACH", 10)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(6000, 12))
    if clustered:
        x = x / 20 + rng.normal(size=(40, 12))[rng.integers(0, 40, 6000)]
        x[:2000] = x[0] + rng.normal(size=(2000, 12)) / 1000  # a third of all rows lie in one place
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = defaultdict(set)
    rows = neighbours.search(vectors, F.col("vec_id") % 50 == 0).collect()
    for r in rows:
        found[r.query_id].add(r.vec_id)
    hits = 0
    for query in range(0, 6000, 50):
        exact = ((x - x[query]) ** 2).sum(1)
        exact[query] = np.inf
        hits += len(found[query] & set(np.argsort(exact)[:10].tolist()))
    assert hits / 1200 >= 0.9 and len(rows) == 1200
    assert np.mean([r.compared_all for r in rows]) < 0.1
