"""Operators that read whole texts, against brute-force versions on small rows."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from locusfold.llm import components, languages, matrices, packing, sampling, simhash, tokens, toxicity

SCHEMA = "doc_id bigint, text string, size int, doc string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a very long one, repeated rows, a null id and columns named like internal ones."""
    rows = [(1, None), (2, ""), (3, "one two, three."), (3, "one two, three."), (4, "word " * 9000), (None, "É’S ΑΣ x"), (5, " \n ")]
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], SCHEMA)


def whole_ids(texts):
    full = tokens.Encoder(TOKENIZER).tokenizer
    return [[*full.encode(text or "", add_special_tokens=False).ids, 0] for text in texts]


def test_memo_gives_the_tokenizers_ids():
    own = tokens.Encoder(TOKENIZER)
    texts = ["It's A test, isn't it?!", "Éa’Straße ß. x\x1cy\x85z\xa0w 12", "ΑΣ İstanbul", "<|endoftext|> A", "", "  \n"]
    assert [np.frombuffer(own.encode(t), "<u4").tolist() for t in texts] == [ids[:-1] for ids in whole_ids(texts)]


def test_packing_keeps_every_token(odd):
    rows = packing.pack(odd, TOKENIZER, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    texts = {r.doc_id: r.text for r in odd.collect()}
    for (doc, text), ids in zip(texts.items(), whole_ids(texts.values())):
        copies = 2 if doc == 3 else 1
        data = np.array(ids, "<u4").tobytes()
        expected = [(n, n * 64, zlib.crc32(data[256 * n:256 * n + 256])) for n in range(-(-len(ids) // 64))] * copies
        assert sorted((r.piece, r.start, r.ids_crc32) for r in by_doc[doc]) == sorted(expected)
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= -(-total // 64) + 1


def test_packing_merges_leftovers_of_many_tasks(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.repeat(F.lit("the "), (F.col("id") % 50 + 1).cast("int")).alias("text"))
    found = packing.pack(docs.repartition(20), TOKENIZER, capacity=64)
    row = found.agg(F.count_distinct("sequence_id").alias("n"), F.sum("length").alias("tokens")).first()
    assert row.n <= -(-row.tokens // 64) + 1
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def test_matrices_hold_every_document(odd):
    found = defaultdict(dict)
    for m in matrices.matrices(odd, TOKENIZER, width=64, rows_each=8).collect():
        ids, positions = (np.frombuffer(x, f"<u{n}") for x, n in ((m.ids, m.id_bytes), (m.position_ids, 2)))
        assert len(ids) == m.n_rows * 64 == m.cu_seqlens[-1] and m.n_rows <= 8
        for begin, end, segment in zip(m.cu_seqlens, m.cu_seqlens[1:], m.segments):
            assert positions[begin:end].tolist() == list(range(end - begin)) and begin // 64 == (end - 1) // 64
            if segment.piece >= 0:
                found[segment.doc_id][segment.piece] = ids[begin:end].tolist()
    texts = {r.doc_id: r.text for r in odd.collect()}
    for doc, ids in zip(texts, whole_ids(texts.values())):
        assert [i for piece in sorted(found[doc]) for i in found[doc][piece]] == ids


def test_segment_tree_finds_the_least_room():
    rooms = matrices.Rooms(10)
    for room in (3, 7, 10):
        rooms.add(room, 1)
    assert [rooms.least(size) for size in range(1, 11)] == [3, 3, 3, 7, 7, 7, 7, 10, 10, 10]
    rooms.add(10, -1)
    assert rooms.least(8) is None


def test_simhash_groups_match_all_pairs(spark, odd):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40)
    values = [int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 60, (6, 2))]
    chain = [sum(3 << 2 * k for k in range(n)) for n in range(12)]  # each two bits from the next
    star = [int(base[0]) ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(i)]  # crowds its blocks
    values = sorted({*values, *chain, *star})
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "simhash bigint"), 2)
    found = {r.node: r.root for r in components.components(links).collect()}
    assert {v: found.get(v, v) for v in values} == {v: top(v) for v in values}
    rows = {(r.doc_id, r.simhash, r.component_id) for r in simhash.groups(odd).collect()}
    assert {(1, 0, 1), (2, 0, 1), (5, 0, 1)} <= rows


def test_simhash_bits_by_definition():
    import xxhash
    text = "The cat\x0bsat on the cat sat on ÄB"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("a b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \t") == 0


def test_fingerprints_estimate_weighted_jaccard(spark, odd):
    texts = {1: "a a a b c d e f g h", 2: "a b b c d e x y z w", 3: "a a a b c d e f g h"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r.fingerprint for r in sampling.fingerprints(rows, ["doc_id"], samples=400).collect()}
    same = np.mean([found[1][i:i + 4] == found[2][i:i + 4] for i in range(0, 1600, 4)])
    assert found[1] == found[3]
    assert abs(same - 5 / 15) < 0.08  # the smaller counts add up to 5, the larger ones to 15
    prints = sampling.fingerprints(odd, ["doc_id"]).collect()
    assert len(prints) == odd.count() and len({r.fingerprint for r in prints if r.doc_id in (1, 2, 5)}) == 1


def test_unrelated_long_texts_share_no_samples(spark):
    texts = spark.range(12).select(F.col("id").alias("doc_id"), F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(10_000)), lambda i: F.concat_ws("-", "id", i)), " ").alias("text"))
    prints = [r.fingerprint for r in sampling.fingerprints(texts, ["doc_id"]).collect()]
    same = [a[i:i + 4] == b[i:i + 4] for n, a in enumerate(prints) for b in prints[:n] for i in range(0, 256, 4)]
    assert np.mean(same) < 0.001


def test_languages_on_held_out_rows(spark, odd):
    # Made-up words in two invented languages.
    rng = np.random.default_rng(2)
    parts = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["sch", "ein", "ung", "ver"]}
    rows = [(i, lang, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(20)))
            for i, lang in enumerate(["xx", "yy"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    model = languages.train(docs.filter("doc_id < 60"))
    probability = np.exp2(-model.length.reshape(-1, languages.SYMBOLS, 2).astype(float)).sum(1)
    assert np.allclose(probability, 1, atol=1e-5)
    found = languages.classify(docs.filter("doc_id >= 60"), model, keep=("doc_id", "lang")).collect()
    assert len(found) == 20 and all(r.doc.lang == r.lang_pred and r.score > 0.99 for r in found)
    unknown = {r.doc.doc_id: (r.lang_pred, r.score) for r in languages.classify(odd, model).collect()}
    assert unknown[1] == unknown[2] == unknown[5] == ("und", 0.0)
    signs = spark.createDataFrame([(1, "½ ² 7 _"), (2, "٣ ½ a")], "doc_id int, text string")
    assert [r.lang_pred == "und" for r in languages.classify(signs, model).orderBy("doc.doc_id").collect()] == [True, False]
    for unlabelled in (docs.limit(0), docs.withColumn("lang", F.lit(None).cast("string"))):
        found = languages.classify(docs, languages.train(unlabelled)).collect()
        assert len(found) == docs.count() and {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}


def test_toxicity_chain_on_held_out_rows(spark, odd):
    # Made-up texts; "grobian" and what begins like it stand for insults, "spam" for junk.
    rng = np.random.default_rng(3)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{chr(97 + a)}{chr(97 + b)}" for a, b in rng.integers(0, 26, (60, 2))]
        junk, toxic = i % 3 == 0, i % 4 == 0
        words += ["spam"] * junk + [f"grobian{chr(97 + i % 7)}"] * toxic
        rows.append((i, " ".join(rng.permutation(words))))
        labels.append((i, int(junk), int(toxic) if i % 50 else None))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    marks = spark.createDataFrame(labels, "doc_id bigint, junk int, toxic int")
    chain = toxicity.train(docs, marks.filter("doc_id < 400"), ["junk", "toxic"])
    assert [len(link.dense) for link in chain.links] == [4, 5]
    found = toxicity.predict(docs.filter("doc_id >= 400"), chain).collect()
    assert np.mean([(r.toxic > 0.5) == (r.doc.doc_id % 4 == 0) and (r.junk > 0.5) == (r.doc.doc_id % 3 == 0) for r in found]) > 0.97
    assert toxicity.predict(odd, chain).count() == odd.count()
    none = toxicity.train(docs, marks.limit(0), ["junk", "toxic"])
    assert toxicity.predict(docs, none).agg(F.max("toxic")).first()[0] < 0.01


def plain_bits(text, training):
    """Code length of a text by a coder that looks every context up in the training texts' symbols."""
    def symbols(t):
        return [0] * languages.ORDER + languages.FOLD[np.frombuffer(t.encode(), np.uint8)].tolist()
    counts = defaultdict(lambda: defaultdict(int))
    for t in training:
        s = symbols(t)
        for at in range(languages.ORDER, len(s)):
            for size in range(languages.ORDER + 1):
                counts[tuple(s[at - size:at])][s[at]] += 1

    def chances(context):
        shorter = chances(context[1:]) if context else [1 / languages.SYMBOLS] * languages.SYMBOLS
        seen = counts[context] if context in counts else {}
        rest = sum(p for x, p in enumerate(shorter) if x not in seen)
        if not seen:
            return shorter
        total = sum(seen.values()) + (len(seen) if rest else 0)
        return [seen[x] / total if x in seen else len(seen) / total * shorter[x] / rest for x in range(languages.SYMBOLS)]
    s = symbols(text)
    return -sum(np.log2(chances(tuple(s[at - languages.ORDER:at]))[s[at]]) for at in range(languages.ORDER, len(s)))


def test_code_lengths_are_those_of_a_plain_coder(spark):
    training = {"aa": ["the rain in spain", "then it rains", "a"], "bb": ["é pluie, été", "pleut il?"]}
    rows = [(lang, t) for lang, ts in training.items() for t in ts]
    model = languages.train(spark.createDataFrame(rows, "lang string, text string"))
    texts = ["the pluie rains", "x", "été in 42"]
    assert np.allclose(model.bits([t.encode() for t in texts]), [[plain_bits(t, training[lang]) for lang in model.languages] for t in texts], rtol=1e-4)


BARE = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import functions as F
from locusfold.llm import decontamination, importance, languages, lexical, simhash, toxicity
from locusfold.session import build_session
spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "2", "spark.sql.warehouse.dir": sys.argv[2]})

def library_is_absent(batches):
    try:
        import locusfold
    except ImportError:
        yield from batches
assert spark.range(1).mapInArrow(library_is_absent, "id bigint").count() == 1
docs = spark.range(40).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "ka lo mi tu").otherwise("sch ein ung").alias("text"),
                              (F.col("id") % 2).cast("string").alias("lang"), (F.col("id") % 2).cast("int").alias("toxic"))
items = docs.filter("doc_id < 2").select(F.col("doc_id").alias("item_id"), "text")
assert languages.classify(docs, languages.train(docs)).filter("lang_pred <> 'und'").count() == 40
assert toxicity.predict(docs, toxicity.train(docs, docs.select("doc_id", "toxic"), ["toxic"])).count() == 40
assert decontamination.scan(docs, items).filter("n_hit > 0").count() == decontamination.clean(docs, items, most=1).count() == 40
assert importance.resample(docs, items, percent=50, least_words=1).filter("rank is not null").count() == 20
assert lexical.search(docs, items, top=3).count() == 6 and simhash.groups(docs).count() == 40
print("done")
"""


def test_executors_without_the_library(tmp_path):
    import subprocess
    import sys
    import locusfold
    root = os.path.dirname(os.path.dirname(locusfold.__file__))
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", BARE, root, str(tmp_path / "tables")], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert ran.stdout.strip().endswith("done"), ran.stderr[-3000:]
