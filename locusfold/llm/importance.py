"""Resampling documents by importance, so that their features follow those of target texts.

Features are runs of words, hashed by CRC-32 into buckets. A bucket weighs the more the
commoner its features are in the target texts than in the documents. A document's weight
is the sum over its features; Gumbel noise drawn from its id is added, and the highest
scores are drawn, which samples without replacement in proportion to the importance.

CRCs are computed for whole sets of features at once: features of equal length form a
matrix of bytes, and all their CRCs take in one column after the other.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import global_rank
from .tables import column, from_texts, saved
from .words import words

BUCKETS = 10_000
POLYNOMIAL = 0xEDB88320
# Longer features are rare (runs of characters without a gap); each gets its CRC alone.
LONGEST_COLUMNS = 256
FEATURES_KEPT = 1_000_000
FEATURES_AT_ONCE = 200_000


def crc_steps() -> np.ndarray:
    """What each value of the lowest byte does to a CRC."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> 1) ^ np.where(steps & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    return steps


def crc32s(features: list[bytes], steps: np.ndarray) -> np.ndarray:
    """The CRC-32 of every feature."""
    by_length, crcs = defaultdict(list), np.zeros(len(features), np.uint32)
    for place, feature in enumerate(features):
        by_length[len(feature)].append(place)
    for length, places in by_length.items():
        if length > LONGEST_COLUMNS:
            crcs[places] = [zlib.crc32(features[place]) for place in places]
            continue
        matrix = np.frombuffer(b"".join([features[place] for place in places]), np.uint8).reshape(len(places), length)
        state = np.full(len(places), 0xFFFFFFFF, np.uint32)
        for letters in matrix.T:
            state = steps[(state ^ letters) & 0xFF] ^ (state >> 8)
        crcs[places] = ~state
    return crcs


class Hashed(dict):
    """Feature -> bucket, filled for all new features of some texts at once."""

    def __init__(self, buckets: int, longest: int):
        super().__init__()
        self.buckets, self.longest, self.steps = buckets, longest, crc_steps()

    def of(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
        """Per part of the texts, in order: the words and the features of every text, and the buckets of all features."""
        n_words, n_features, features = [], [], []
        for text in texts:
            found = words(text)
            before = len(features)
            features += found
            for n in range(2, self.longest + 1):
                features += map(b" ".join, zip(*(found[at:] for at in range(n))))
            n_words.append(len(found))
            n_features.append(len(features) - before)
            if len(features) >= FEATURES_AT_ONCE:
                yield n_words, n_features, self._buckets(features)
                n_words, n_features, features = [], [], []
        yield n_words, n_features, self._buckets(features)

    def _buckets(self, features: list[bytes]) -> np.ndarray:
        if len(self) > FEATURES_KEPT:
            self.clear()
        new = [feature for feature in set(features) if feature not in self]
        self.update(zip(new, (crc32s(new, self.steps) % self.buckets).tolist()))
        return np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def histogram(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, counts = Hashed(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, found in hashed.of(batch.column(0).to_pylist()):
                counts += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(column(text_col)).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of every bucket's smoothed share in the target and in the source, rounded down."""
    buckets = len(source)
    ratio = ((target + 1.0) * (source.sum() + buckets)) / ((source + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, keep: list[str], text_col: str = "text", longest: int = 1) -> DataFrame:
    """``doc`` (a struct of the columns ``keep``), n_words, n_features and weight of every document."""
    def start():
        hashed = Hashed(len(gain), longest)

        def run(texts):
            parts = []
            for n_words, n_features, buckets in hashed.of(texts):
                ends, sums = np.cumsum(n_features, dtype=np.int64), np.append(0, np.cumsum(gain[buckets]))
                parts.append([n_words, n_features, np.diff(sums[ends], prepend=0)])
            return [np.concatenate(column).astype(np.int64) for column in zip(*parts)]
        return run
    return from_texts(docs, text_col, keep, "n_words bigint, n_features bigint, weight bigint", start)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, longest: int = 1,
             buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``least_words`` words, rounded down.

    Returns doc_id, n_words, n_features, weight, score and rank (from 1, highest score first, ties to
    the smaller id; null if not drawn) of every document. Null texts count as empty and have weight 0.
    The noise depends on ``seed`` and the id alone, so reruns agree; rows of one id share it, and a
    null id counts as an empty text there and comes last among ties.
    """
    gain = gains(histogram(docs, text_col, longest, buckets), histogram(target, target_text_col, longest, buckets))
    weighed = weigh(docs, gain, [id_col], text_col, longest).select(F.col("doc").getField(id_col).alias("doc_id"), "n_words", "n_features", "weight")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = saved(weighed.withColumn("score", F.col("weight") + noise), "importance")
    eligible = F.col("n_words") >= least_words
    wanted = scored.filter(eligible).count() * percent // 100
    order = [eligible.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    return global_rank(scored, order, "place").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= wanted, F.col("place")).alias("rank"))
