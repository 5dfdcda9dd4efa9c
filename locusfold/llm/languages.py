"""Language identification by prediction with partial matching (PPM).

One context tree per language holds how often each byte followed the bytes
before it, for contexts of up to ``ORDER`` bytes. A byte unseen in a context
escapes to the next shorter one (escape method C, with exclusion), so every
context has a proper probability distribution and a text an exact code length.
A text gets the language whose frozen tree codes it shortest. Bytes are folded
to 64 symbols first: case, digits and punctuation do not matter.

Counting covers the whole training text and moves only context counts. The
trees are turned into one table of code lengths, whose size depends on the
number of languages and contexts, not on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import column, from_texts

ORDER = 3
SYMBOLS = 64
CHUNK_BYTES = 1 << 21
UNKNOWN = "und"
GAP = b" " * ORDER


def _fold() -> np.ndarray:
    """Byte -> symbol: white space 0, letters 1-26, digits 27, other ASCII 28, the rest by its low bits."""
    table = np.full(256, 28, np.uint32)
    table[:33] = 0
    table[48:58] = 27
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[128:] = 29 + (np.arange(128, 256) & 31)
    return table


FOLD = _fold()


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte with its ORDER bytes before it as one number, and where texts begin and end.

    Texts are preceded by white space, which belongs to none.
    """
    symbols = FOLD[np.frombuffer(GAP + GAP.join(texts) + GAP, np.uint8)]
    grams = symbols[ORDER:].copy()
    for back in range(1, ORDER + 1):
        grams |= symbols[ORDER - back:-back] << np.uint32(6 * back)
    begins = np.cumsum([0, *(len(text) + ORDER for text in texts)])
    return grams, begins[:-1], begins[1:] - ORDER


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about CHUNK_BYTES, with the number of the first."""
    first, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES:
            yield first, texts[first:at + 1]
            first, size = at + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, places = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(places, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)


@dataclass
class Model:
    """Code lengths in bits of each symbol, per context node and language."""
    languages: list[str]
    node: np.ndarray    # context of ORDER symbols -> its node, or that of its longest known end
    length: np.ndarray  # (nodes * SYMBOLS, languages)

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """The code length of every text under every language."""
        found = np.zeros((len(texts), len(self.languages)))
        for first, some in _chunks(texts):
            grams, begins, ends = _grams(some)
            own = self.length[self.node[grams >> np.uint32(6)] * SYMBOLS + (grams & np.uint32(SYMBOLS - 1))]
            sums = np.add.reduceat(own, np.ravel([begins, ends], "F"), axis=0, dtype=np.float64)[::2]
            found[first:first + len(some)] = np.where((ends > begins)[:, None], sums, 0)
        return found


def _distribution(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Symbol probabilities of contexts from their counts and the next shorter contexts' probabilities."""
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    seen = counts > 0
    unseen = np.where(seen, 0, shorter)
    rest = unseen.sum(1, keepdims=True)
    escapes = (rest > 0) & (total > 0)
    known = counts / np.maximum(total + np.where(escapes, kinds, 0), 1)
    escaped = unseen * (kinds / np.maximum(total + kinds, 1)) / np.where(escapes, rest, 1)
    return np.where(total > 0, np.where(seen, known, np.where(escapes, escaped, 0)), shorter)


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> Model:
    """Context trees from every row with a language and a text.

    Without such rows the model has no languages.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in batches:
            by: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by.setdefault(lang, []).append(text.encode())
            for lang, texts in by.items():
                for _, some in _chunks(texts):
                    grams, begins, ends = _grams(some)
                    inside = np.ones(len(grams), bool)
                    for gap in range(ORDER):
                        inside[ends + gap] = False
                    own = found.setdefault(lang, [])
                    own.append(np.unique(grams[inside], return_counts=True))
                    if len(own) > 8:
                        found[lang] = [_merged(own)]
        for lang, own in found.items():
            grams, counts = _merged(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int32)), pa.array(counts)],
                ["lang", "gram", "n"])

    rows = labelled.select(column(lang_col).alias("lang"), column(text_col).alias("text")).dropna()
    counts = (rows.mapInArrow(count, "lang string, gram int, n bigint")
                  .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return Model([], np.zeros(SYMBOLS ** ORDER, np.int32), np.zeros((SYMBOLS, 0), np.float32))
    grams = counts["gram"].to_numpy()
    languages = sorted(counts["lang"].unique())
    contexts = np.unique(grams >> 6)
    short = SYMBOLS ** (ORDER - 1)
    node = np.arange(SYMBOLS ** ORDER, dtype=np.int32) % short
    node[contexts] = short + np.arange(len(contexts))
    length = np.empty(((short + len(contexts)) * SYMBOLS, len(languages)), np.float32)
    for at, lang in enumerate(languages):
        own = (counts["lang"] == lang).to_numpy()
        code, n = grams[own], counts["n"].to_numpy()[own].astype(float)
        probability = np.full((1, SYMBOLS), 1 / SYMBOLS)
        for order in range(ORDER):
            size = SYMBOLS ** (order + 1)
            table = np.bincount(code % size, n, size).reshape(-1, SYMBOLS)
            probability = _distribution(table, np.tile(probability, (len(table) // len(probability), 1)))
        table = np.zeros((len(contexts), SYMBOLS))
        table[np.searchsorted(contexts, code >> 6), code & (SYMBOLS - 1)] = n
        longest = _distribution(table, probability[contexts % short])
        with np.errstate(divide="ignore"):
            length[:, at] = np.minimum(-np.log2(np.concatenate([probability, longest])), 64).ravel()
    return Model(languages, node, length)


def classify(docs: DataFrame, model: Model, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """lang_pred and score of every document, from its whole text, beside ``doc``: the columns ``keep``.

    The score is the language's posterior probability when all are equally
    likely beforehand. A null text or one without a letter is ``und`` with score
    0, and so is every text if the model has no languages. Repeated rows are
    predicted each on their own; ties go to the language that sorts first.
    """
    # Broadcast values are pickled by name, so they hold plain data: executors lack this library.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.node, model.length))

    def start():
        own = Model(*shared.value)

        def work(texts: list[str | None]) -> list:
            if not own.languages:
                return [[UNKNOWN] * len(texts), np.zeros(len(texts))]
            known = np.array([any(map(str.isalpha, text or "")) for text in texts], bool)
            bits = own.bits([text.encode() if text else b"" for text in texts])
            score = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
            names = [own.languages[i] if k else UNKNOWN for i, k in zip(bits.argmin(1), known)]
            return [names, np.where(known, score, 0.0)]
        return work

    return from_texts(docs, text_col, list(keep), "lang_pred string, score double", start)
