"""Operators that compare documents with test items, against brute-force versions on small rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from locusfold.llm import decontamination, importance, lexical
from locusfold.llm.words import words

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts over few words: nulls, empty and very long ones, copies, a null id, clashing column names."""
    rng = np.random.default_rng(5)
    vocabulary = ["the", "The", "of", "é", "Ünd", "x1", "42", "rain", "cold", "tea", "zebra"]
    texts = [" ".join(rng.choice(vocabulary[:rng.integers(2, 12)], rng.integers(1, 60))) for _ in range(300)]
    texts += [None, "", " ,;\n", "tea, rain!Cold\x85tea", "cold tea " * 20000, "q" * 3000 + " tea", texts[0], texts[0]]
    rows = [(i if i != 7 else None, text, i, "doc", [i]) for i, text in enumerate(texts)]
    rows += [rows[3], rows[3]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score int, doc string, items array<int>").repartition(7)


@pytest.fixture(scope="module")
def items(spark):
    texts = ["tea rain cold tea of the", "the of", "Zebra", None, "", "rain cold the of the the of tea x1 42 the", "never seen words", "tea rain cold tea of the"]
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "x1 x1 x1"), (2, "Zebra")], "item_id int, text string")


def test_words():
    text = "A-b É\x85é _x٣ Z9\x7f~ İ"
    assert [w.decode() for w in words(text)] == WORD.findall(lower(text)) and words(None) == []


def occurrences(doc, items, window):
    """Word numbers hit and ids of the items that hit them, by comparing every place with every window."""
    hit, owners = set(), set()
    for item, text in items:
        item_words = WORD.findall(lower(text))
        size = min(window, len(item_words))
        for at in range(len(item_words) - size + 1 if size else 0):
            for start in range(len(doc) - size + 1):
                if doc[start:start + size] == item_words[at:at + size]:
                    hit |= set(range(start, start + size))
                    owners |= {item} - {None}
    return hit, owners


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_item_passages(docs, items, block_bytes):
    given = [tuple(r) for r in items.collect()]
    rows = decontamination.scan(docs, items, window=4, block_bytes=block_bytes).collect()
    assert len(rows) == docs.count()
    for r in rows:
        found = WORD.findall(lower(r.doc.text))
        assert r.n_words == len(found) and all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
        if len(found) < 1000:
            hit, owners = occurrences(found, given, 4)
            assert {w for s in r.spans for w in range(s.start, s.end)} == hit and r.n_hit == len(hit) and set(r["items"]) == owners


def test_passages_are_cut_out(spark, items):
    texts = {1: "Keep this: rain, COLD tea! of the rest is fine and long enough", 2: "a zebra", 3: None, 4: "zebra zebra zebra", 5: ""}
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id int, text string, n_hit int")
    found = decontamination.clean(docs, items, window=4, most=0.5)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == {1: "Keep this:  rest is fine and long enough", 2: "a ", 3: None, 5: ""}


def test_checksums_of_many_features():
    features = [b"", b"a", b"b", b"\xc3\xa9", b"ab" * 100, b"x" * 1000, b"a"] + [str(i).encode() for i in range(500)]
    assert importance.crc32s(features, importance.crc_steps()).tolist() == [zlib.crc32(f) for f in features]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(docs, items, longest):
    buckets = 50

    def features(text):
        found = WORD.findall(lower(text))
        return [zlib.crc32(" ".join(found[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
    rows = [(r.doc_id, r.text, features(r.text)) for r in docs.collect()]
    source, target = Counter(b for *_, f in rows for b in f), Counter(b for r in items.collect() for b in features(r.text))
    s, t = sum(source.values()), sum(target.values())
    gain = [math.floor(1000 * math.log((target[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets)))) for b in range(buckets)]
    expected = []
    for doc, text, found in rows:
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        n_words = len(WORD.findall(lower(text)))
        expected.append([doc, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))])
    eligible = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for place, row in enumerate(eligible, 1):
        row.append(place if place <= len(eligible) * 30 // 100 else None)
    found = importance.resample(docs, items, percent=30, longest=longest, buckets=buckets).collect()
    assert sorted(map(str, (list(r) for r in found))) == sorted(map(str, (r + [None] * (6 - len(r)) for r in expected)))


@pytest.mark.parametrize("top, segment_docs, run, block_bytes", [(5, 40, 16, 1 << 20), (20, 1000, 2048, 30), (500, 100, 64, 1 << 20)])
def test_best_documents(docs, items, monkeypatch, top, segment_docs, run, block_bytes):
    monkeypatch.setattr(lexical, "SEGMENT_DOCS", segment_docs)
    monkeypatch.setattr(lexical, "RUN", run)
    texts = [(r.doc_id, Counter(WORD.findall(lower(r.text)))) for r in docs.collect()]
    n, total = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    expected = Counter()
    for item in items.collect():
        scored = []
        for doc, counts in texts:
            m = 100 - 25 + 25 * counts.total() * n // total
            score = 0
            for word in WORD.findall(lower(item.text)):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(word in c for _, c in texts) + 1)))
                score += weight * (1_000_000_000 * counts[word] // (1000 * counts[word] + 12 * m))
            if score:
                scored.append((-score, doc is None, doc))
        scored.sort(key=lambda s: s[:2] + (s[2] or 0,))
        expected.update((item.item_id, rank, doc, -score) for rank, (score, _, doc) in enumerate(scored[:top], 1))
    assert Counter(map(tuple, lexical.search(docs, items, top, block_bytes=block_bytes).collect())) == expected


def test_empty_tables(docs, items):
    none, no_items = docs.limit(0), items.limit(0)
    assert decontamination.scan(none, items).count() == importance.resample(none, items).count() == lexical.search(none, items).count() == 0
    assert lexical.search(docs, no_items).count() == 0
    assert {r.n_hit for r in decontamination.scan(docs, no_items).collect()} == {0}
    assert importance.resample(docs, no_items).count() == docs.count()
