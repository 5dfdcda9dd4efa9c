"""Toxicity by a classifier chain: one linear model per category, in a fixed order.

Each model sees the words of a text and the probabilities that the models before
it gave. For training, those probabilities are out-of-fold: they come from
models that did not see the document, as they will in use.

Words count by themselves and by how they begin, so inflected forms share
weights. A model keeps only features whose share differs clearly between the
two classes, so long clean texts do not add up many small weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import column, from_texts

BEGINNINGS = (4, 5, 6)
LEAST_DOCUMENTS = 3
LEAST_Z = 5.0
FEATURES = 200
WORDS_KEPT = 500_000
WORD = re.compile(r"[^\W\d_]+")


def features_of(word: str) -> list[int]:
    """The word and its beginnings, as signed 32-bit hashes."""
    own = [f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n]
    return [zlib.crc32(name.encode()) - (1 << 31) for name in (word, *own)]


def read_text(text: str | None) -> tuple[set[str], list[float]]:
    """A text's distinct words in lower case, and its style: shares of capitals, marks, digits, new words."""
    if not text:
        return set(), [0.0] * 4
    data = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(data, minlength=256)
    words = WORD.findall(text.lower())
    distinct = set(words)
    return distinct, [kinds[65:91].sum() / len(data), kinds[33:48].sum() / len(data), kinds[48:58].sum() / len(data),
                      len(distinct) / max(len(words), 1) ** 0.9]


@dataclass
class Link:
    """One linear model: weights of word features, of style and earlier categories, and the bias."""
    words: dict[int, float]
    dense: np.ndarray
    bias: float

    def score(self, counts: np.ndarray, dense: np.ndarray) -> np.ndarray:
        return counts + dense @ self.dense + self.bias


@dataclass
class Sample:
    """Word features of documents as (document, place in ``names``) pairs, and their style."""
    doc: np.ndarray
    place: np.ndarray
    names: np.ndarray
    style: np.ndarray

    def sums(self, weights: dict[int, float]) -> np.ndarray:
        own = np.zeros(len(self.names))
        own[np.searchsorted(self.names, np.array(list(weights), np.int64))] = list(weights.values())
        return np.bincount(self.doc, own[self.place], len(self.style))


def fit_link(sample: Sample, dense: np.ndarray, target: np.ndarray, rows: np.ndarray, penalty: float = 0.1) -> Link:
    """Logistic regression on the chosen rows, by Newton steps on the features that tell the classes apart."""
    target, inside = target.astype(float), np.zeros(len(target), bool)
    inside[rows] = True
    own = inside[sample.doc]
    doc, place, names = sample.doc[own], sample.place[own], sample.names
    ones = max(target[rows].sum(), 1e-9)
    rest = max(len(rows) - target[rows].sum(), 1e-9)
    with_one, docs = np.bincount(place, target[doc], len(names)), np.bincount(place, minlength=len(names))
    share = np.clip(docs / len(rows), 1e-9, 1 - 1e-9)
    z = np.abs(with_one / ones - (docs - with_one) / rest) / np.sqrt(share * (1 - share) * (1 / ones + 1 / rest))
    z[docs < LEAST_DOCUMENTS] = 0
    chosen = np.argsort(-z, kind="stable")[:FEATURES]
    chosen = chosen[z[chosen] >= LEAST_Z]
    column_of = np.full(len(names), -1)
    column_of[chosen] = np.arange(len(chosen))
    words = np.zeros((len(target), len(chosen)))
    kept = column_of[place] >= 0
    np.add.at(words, (doc[kept], column_of[place[kept]]), 1)
    x = np.hstack([words, dense, np.ones((len(target), 1))])[rows]
    y, w = target[rows], np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return Link(dict(zip(names[chosen].tolist(), w[:len(chosen)].tolist())), w[len(chosen):-1], float(w[-1]))


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class Chain:
    """The models of the categories, in chain order."""
    categories: list[str]
    links: list[Link] = field(default_factory=list)

    def predict(self, counts: np.ndarray, style: np.ndarray) -> np.ndarray:
        """Probabilities (documents, categories); counts: summed word weights (documents, categories)."""
        dense, found = style, []
        for at, link in enumerate(self.links):
            found.append(probability(link.score(counts[:, at], dense)))
            dense = np.column_stack([dense, found[-1]])
        return np.column_stack(found)


def train(docs: DataFrame, labels: DataFrame, categories: list[str], per_class: int = 2_500, folds: int = 5,
          id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Fit the chain on documents with labels (the id and a 0/1 column per category).

    At most ``per_class`` labels of each category, and as many without any, are
    used, chosen by a hash of their id; rows with a null are not. A category
    without examples of both classes gets a model that never finds it.
    """
    marks = labels.select(column(id_col).alias("doc_id"),
                          *[(column(c) > 0).cast("int").alias(f"c{i}") for i, c in enumerate(categories)]).dropna()
    order = [F.xxhash64("doc_id"), "doc_id"]
    none = reduce(lambda a, b: a & b, [F.col(f"c{i}") == 0 for i in range(len(categories))])
    parts = [marks.filter(f"c{i} = 1").orderBy(*order).limit(per_class) for i in range(len(categories))]
    chosen = reduce(DataFrame.unionAll, [marks.filter(none).orderBy(*order).limit(per_class), *parts]).distinct()
    # At most per_class rows for each category and once more, so they go to every task.
    texts = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))
    chosen = texts.join(F.broadcast(chosen), "doc_id").select(
        "text", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(folds)).cast("int").alias("fold"),
        F.array(*[f"c{i}" for i in range(len(categories))]).alias("labels"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [read_text(text) for text in batch.column("text").to_pylist()]
            hashes = [np.array(sorted({f for word in words for f in features_of(word)}), np.int32) for words, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("fold"), pa.array(hashes, pa.list_(pa.int32())),
                 pa.array([style for _, style in found], pa.list_(pa.float64())), batch.column("labels")],
                ["fold", "features", "style", "labels"])

    table = chosen.mapInArrow(extract, "fold int, features array<int>, style array<double>, labels array<int>").toArrow()
    chain = Chain(categories)
    if not table.num_rows:
        chain.links = [Link({}, np.zeros(4 + i), -30.0) for i in range(len(categories))]
        return chain
    lists = table["features"].combine_chunks()
    names, place, docs_with = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    place = place.astype(np.int32)
    doc = np.repeat(np.arange(table.num_rows, dtype=np.int32), lists.value_lengths().to_numpy())
    known = (docs_with >= LEAST_DOCUMENTS)[place]
    names, place = names[docs_with >= LEAST_DOCUMENTS], (np.cumsum(docs_with >= LEAST_DOCUMENTS) - 1)[place[known]]
    sample = Sample(doc[known], place, names, np.array(table["style"].to_pylist()))
    fold, labels, dense = table["fold"].to_numpy(), np.array(table["labels"].to_pylist()), sample.style
    everything = np.arange(table.num_rows)
    for at in range(len(categories)):
        if len(set(labels[:, at])) < 2:
            chain.links.append(Link({}, np.zeros(dense.shape[1]), -30.0))
            dense = np.column_stack([dense, np.zeros(table.num_rows)])
            continue
        chain.links.append(fit_link(sample, dense, labels[:, at], everything))
        if at + 1 < len(categories):
            held_out = np.zeros(table.num_rows)
            for own in range(folds):
                link = fit_link(sample, dense, labels[:, at], everything[fold != own])
                held_out = np.where(fold == own, probability(link.score(sample.sums(link.words), dense)), held_out)
            dense = np.column_stack([dense, held_out])
    return chain


def predict(docs: DataFrame, chain: Chain, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The probability of every category, in a column of its name, beside ``doc``: the columns ``keep``.

    Whole texts are read; a null text counts as empty. Repeated rows are
    predicted each on their own.
    """
    def start():
        weights: dict[int, np.ndarray] = {}
        for at, link in enumerate(chain.links):
            for key, weight in link.words.items():
                weights.setdefault(key, np.zeros(len(chain.links)))[at] = weight
        memo: dict[str, list[int]] = {}

        def hits(word: str) -> list[int]:
            if len(memo) >= WORDS_KEPT:
                memo.clear()
            own = memo[word] = [f for f in features_of(word) if f in weights]
            return own

        def work(texts: list[str | None]) -> list:
            counts, styles = np.zeros((len(texts), len(chain.links))), []
            for row, text in enumerate(texts):
                words, style = read_text(text)
                styles.append(style)
                found = {f for word in words for f in (memo[word] if word in memo else hits(word))}
                for feature in found:
                    counts[row] += weights[feature]
            return list(chain.predict(counts, np.array(styles).reshape(-1, 4)).T)
        return work

    return from_texts(docs, text_col, list(keep), ", ".join(f"`{c}` double" for c in chain.categories), start)
