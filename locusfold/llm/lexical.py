"""Ranked word search: the best documents for each of many texts.

Scores follow BM25 in whole numbers, so they are the same on every machine. Documents are
indexed in segments, for the words of the searched texts only; tasks then search the
segments and keep the best documents of each text.

A search mixes two ways. The short posting lists of a text's words are summed up at once,
term by term. Their sums then act as one more list, with its greatest sum as its bound,
beside the long lists, and all of them are walked in document order. Lists that cannot
bring a document among the best by themselves are only looked up, and only for
documents that can still get there with them.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from .tables import column, saved
from .words import BLOCK_BYTES, blocks, words

SEGMENT_POSTINGS = 1_000_000
SEGMENT_DOCS = 50_000
# A list is long when it holds at least one in so many of a segment's documents.
LONG = 16
# Documents walked between two looks at the score to beat.
RUN = 2048


def index(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Segments of documents: their ids and sizes, and postings (place, count) sorted by word number.

    Only words with a number are indexed. ``sizes`` counts all words, as ``n_words`` does for the segment;
    ``n_docs`` counts the documents that have any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(numbers)
    id_type = docs.select(column(id_col)).schema[0].dataType
    schema = T.StructType.fromDDL(f"docs array<{id_type.simpleString()}>, sizes binary, n_docs bigint, n_words bigint, "
                                  "terms array<int>, lengths array<int>, places binary, counts binary")
    types = [to_arrow_type(field.dataType) for field in schema]

    def segment(ids, sizes, terms, counts):
        places = np.repeat(np.arange(len(ids), dtype=np.int32), [len(t) for t in terms])
        terms, counts = np.concatenate(terms), np.concatenate(counts)
        order = np.argsort(terms, kind="stable")
        distinct, lengths = np.unique(terms, return_counts=True)
        sizes = np.array(sizes, np.int64)
        row = [ids, sizes.tobytes(), np.count_nonzero(sizes), int(sizes.sum()), distinct.tolist(), lengths.tolist(),
               places[order].tobytes(), counts[order].astype(np.int32).tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, missing = shared.value.get, len(shared.value)
        ids, sizes, terms, counts, postings = [], [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = words(text)
                known = np.fromiter((number(w, missing) for w in found), np.int32, len(found))
                distinct, count = np.unique(known[known < missing], return_counts=True)
                ids.append(doc)
                sizes.append(len(found))
                terms.append(distinct)
                counts.append(count)
                postings += len(distinct)
                if postings >= SEGMENT_POSTINGS or len(ids) >= SEGMENT_DOCS:
                    yield segment(ids, sizes, terms, counts)
                    ids, sizes, terms, counts, postings = [], [], [], [], 0
        if ids:
            yield segment(ids, sizes, terms, counts)

    return docs.select(column(id_col).alias("id"), column(text_col).alias("text")).mapInArrow(run, schema)


class Best:
    """The best documents found so far: highest score first, ties to the smaller id, null ids last."""

    def __init__(self, top: int):
        self.top, self.rows, self.least = top, [], 1

    def offer(self, scores: np.ndarray, ids: list) -> None:
        if len(scores) > self.top:
            line = np.partition(scores, -self.top)[-self.top]
            chosen = np.flatnonzero(scores >= line)
            scores, ids = scores[chosen], [ids[i] for i in chosen]
        found = [(-score, doc is None, doc) for score, doc in zip(scores.tolist(), ids)]
        self.rows = heapq.nsmallest(self.top, self.rows + found, key=lambda row: row[:2 + (not row[1])])
        if len(self.rows) == self.top:
            self.least = max(1, -self.rows[-1][0])


def search_segment(best: Best, lists: list[tuple], ids: list) -> None:
    """Take the best documents of a segment into ``best``.

    ``lists`` holds (weight, places, impacts) of the searched words; a posting adds weight times impact.
    """
    n = len(ids)
    short = [entry for entry in lists if len(entry[1]) * LONG < n]
    walked = [(int(w * impacts.max()), places, w * impacts) for w, places, impacts in lists if len(places) * LONG >= n]
    if short:
        sums = np.zeros(n, np.int64)
        for weight, places, impacts in short:
            sums[places] += weight * impacts
        places = np.flatnonzero(sums)
        walked.append((int(sums.max()), places, sums[places]))
    walked.sort(key=lambda entry: entry[0])
    reach = np.cumsum([bound for bound, _, _ in walked]).tolist()  # the most that a list and those before it add up to
    if not reach or reach[-1] < best.least:
        return
    marks = np.arange(0, n + RUN, RUN)
    cuts = [np.searchsorted(places, marks) for _, places, _ in walked]
    for run, start in enumerate(range(0, n, RUN)):
        first = next((i for i, most in enumerate(reach) if most >= best.least), None)
        if first is None:
            return
        total = np.zeros(RUN, np.int64)
        for (_, places, scores), cut in zip(walked[first:], cuts[first:]):
            part = slice(cut[run], cut[run + 1])
            total[places[part] - start] += scores[part]
        alive = np.flatnonzero(total)
        for i in range(first - 1, -1, -1):
            alive = alive[total[alive] + reach[i] >= best.least]
            if not len(alive):
                break
            _, places, scores = walked[i]
            part = slice(cuts[i][run], cuts[i][run + 1])
            at = np.searchsorted(places[part], alive + start)
            met = at < cuts[i][run + 1] - cuts[i][run]
            met[met] = places[part][at[met]] == alive[met] + start
            total[alive[met]] += scores[part][at[met]]
        alive = alive[total[alive] >= best.least]
        if len(alive):
            best.offer(total[alive], [ids[i] for i in (alive + start).tolist()])


def _search(segments: DataFrame, queries: list[dict[int, int]], idf: list[int], n_docs: int, n_words: int, top: int,
            saturation: int, by_length: int) -> DataFrame:
    """item (place in ``queries``), doc_id and score of the best documents of every task."""
    shared = segments.sparkSession.sparkContext.broadcast((queries, idf))
    id_type = segments.schema["docs"].dataType.elementType
    arrow_id = to_arrow_type(id_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best = [Best(top) for _ in items]
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                places, counts = np.frombuffer(row["places"], np.int32), np.frombuffer(row["counts"], np.int32).astype(np.int64)
                sizes = np.frombuffer(row["sizes"], np.int64)
                stretch = 100 - by_length + (by_length * sizes * n_docs) // max(n_words, 1)
                impacts = 1_000_000_000 * counts // (1000 * counts + saturation * stretch[places])
                ends = np.cumsum(row["lengths"]).tolist()
                postings = {t: slice(a, b) for t, a, b in zip(row["terms"], [0, *ends], ends)}
                for found, item in zip(best, items):
                    lists = [(weights[t] * repeats, places[postings[t]], impacts[postings[t]])
                             for t, repeats in item.items() if weights[t] and t in postings]
                    search_segment(found, lists, row["docs"])
        rows = [(item, doc, -score) for item, found in enumerate(best) for score, _, doc in found.rows]
        if rows:
            item, doc, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc, arrow_id), pa.array(score, pa.int64())],
                                             ["item", "doc_id", "score"])
    return segments.mapInArrow(run, f"item int, doc_id {id_type.simpleString()}, score bigint")


def _ranked(found: DataFrame, parts: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*parts).orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = 20, saturation: int = 12, by_length: int = 25, id_col: str = "doc_id",
           text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents of every item by the words they share: item_id, rank (from 1), doc_id, score.

    ``saturation`` (in tenths) tells how slowly repeats of a word stop counting and ``by_length`` (in
    percent) how much long documents are discounted. Words that nearly every document holds weigh 0.
    Documents with score 0 are never returned; equal scores go by ascending doc_id, null last. Each row of
    ``items`` is searched by itself, equal ones too. Null texts have no words. Items are taken in blocks of
    ``block_bytes`` of text, with one index for each.
    """
    spark, results = docs.sparkSession, []
    item_type = items.select(column(item_id_col)).schema[0].dataType.simpleString()
    for block in blocks(items, item_id_col, item_text_col, block_bytes):
        numbers: dict[bytes, int] = {}
        queries = [dict(Counter(numbers.setdefault(w, len(numbers)) for w in words(row.text))) for row in block]
        segments = saved(index(docs, numbers, id_col, text_col), "segments")
        holding = [0] * len(numbers)
        for term, n in (segments.select(F.explode(F.arrays_zip("terms", "lengths")).alias("p")).groupBy("p.terms")
                                .agg(F.sum("p.lengths")).collect()):
            holding[term] = n
        n_docs, n_words = (total or 0 for total in segments.agg(F.sum("n_docs"), F.sum("n_words")).first())
        idf = [int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * n + 1)))) for n in holding]
        found = _search(segments, queries, idf, n_docs, n_words, top, saturation, by_length)
        # Every task brings its best; they meet in groups of tasks first, so no item's rows grow with the tasks.
        grouped = _ranked(found.withColumn("part", F.spark_partition_id() % 64), ["item", "part"], top)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"item int, item_id {item_type}")
        results.append(_ranked(grouped.drop("rank", "part"), ["item"], top).join(F.broadcast(names), "item"))
    return reduce(DataFrame.unionAll, results).select("item_id", "rank", "doc_id", "score")

