"""Near-duplicate groups by SimHash: fingerprints that differ in few bits.

Pairs come from pigeonhole blocks. 64 bits are cut into ``distance + 2`` blocks;
fingerprints within ``distance`` bits agree in at least two of them, so equal
pairs of blocks bring every close pair together, and its Hamming distance is
then verified. Equal fingerprints are joined as one. A pair of blocks shared by
more than ``CROWDED`` fingerprints is not expanded into pairs: there every
fingerprint is keyed by all values up to ``distance / 2`` bits away, and the
fingerprints of a key are linked to the key's smallest. Two fingerprints are
within ``distance`` exactly when they share such a value or are linked through
one, so groups come out the same with a number of links that follows the rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .tables import from_texts, saved

BITS = 64
CROWDED = 50
HASH_SEED = 42


def fingerprint(text: str | None, words_each: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    from xxhash import xxh64_intdigest
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(words_each, len(words)))))
    hashes = np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[at:at + (1 << 15)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_each: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and simhash (64 bits as a bigint) of every document; nulls count as empty texts."""
    def start():
        return lambda texts: [np.array([fingerprint(text, words_each) for text in texts], np.uint64).view(np.int64)]

    return from_texts(docs, text_col, [id_col], "simhash bigint", start).select(
        F.col("doc").getField(id_col).alias("doc_id"), "simhash")


def _part(value: Column, begin: int, end: int) -> Column:
    return F.shiftrightunsigned(value, begin).bitwiseAND((1 << (end - begin)) - 1)


def close_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints ``simhash`` within ``distance`` bits of each other."""
    if distance % 2:
        raise ValueError("the distance must be even")
    n_blocks = distance + 2
    cuts = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    keys = [F.struct(F.lit(i).alias("table"), _part(F.col("simhash"), *cuts[a:a + 2]).alias("x"),
                     _part(F.col("simhash"), *cuts[b:b + 2]).alias("y"))
            for i, (a, b) in enumerate(combinations(range(n_blocks), 2))]
    blocks = distinct.select("simhash", F.explode(F.array(*keys)).alias("key")).select("simhash", "key.*")
    sizes = blocks.groupBy("table", "x", "y").agg(F.count("*").alias("n"))
    shared = saved(blocks.join(sizes.filter("n > 1"), ["table", "x", "y"]), "blocks")
    few, many = shared.filter(F.col("n") <= CROWDED), shared.filter(F.col("n") > CROWDED)

    one, other = few.select("table", "x", "y", F.col("simhash").alias("a")), few.select("table", "x", "y", F.col("simhash").alias("b"))
    pairs = (one.join(other, ["table", "x", "y"])
                .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)))
    return pairs.select("a", "b").unionAll(_crowded_links(many.select("simhash").distinct(), distance)).distinct()


def _crowded_links(crowded: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints of crowded blocks: those within half of ``distance`` of a common value."""
    flips = [sum(1 << bit for bit in bits) for n in range(distance // 2 + 1) for bits in combinations(range(BITS), n)]
    signed = [F.lit(flip - (1 << BITS) if flip >> (BITS - 1) else flip).cast("bigint") for flip in flips]
    near = crowded.select("simhash", F.explode(F.array(*signed)).alias("flip")).select(
        "simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("value"))
    first = near.groupBy("value").agg(F.min("simhash").alias("a"), F.count("*").alias("n")).filter("n > 1")
    return (near.join(first, "value").filter(F.col("simhash") != F.col("a"))
                .select("a", F.col("simhash").alias("b")))


def groups(docs: DataFrame, distance: int = 2, words_each: int = 3, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Documents with their near-duplicate group.

    Returns doc_id, simhash and component_id: the smallest doc_id reachable over
    links of at most ``distance`` (an even number) differing bits, the document's own included.
    Texts without words have simhash 0 and are linked like any other. Repeated
    rows come back as often as they went in; a null id never names a group unless
    all of the group's ids are null.
    """
    marked = saved(fingerprints(docs, words_each, id_col, text_col), "simhash")
    distinct = saved(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = components(close_links(distinct.select("simhash"), distance))
    # A group is known by a fingerprint; its name is the least document id among its fingerprints.
    grouped = distinct.join(roots.select(F.col("node").alias("simhash"), "root"), "simhash", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "simhash"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = saved(grouped.join(names, "root").select("simhash", "component_id"), "groups")
    return marked.join(named, "simhash", "left").select("doc_id", "simhash", "component_id")
