"""Passages of test items in documents, found with a suffix automaton of the items.

The items' words go into a generalised suffix automaton. A document's words then
stream through it once: after every word the automaton knows the longest run of
words ending there that some item holds. Runs of ``window`` words or more are hits,
and so is a whole item that is shorter. What is hit can be cut out of the
documents; documents that consist mostly of hits go as a whole.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .automaton import Automaton
from .tables import column, from_texts, saved
from .words import BLOCK_BYTES, blocks, words

WORD = re.compile("[0-9A-Za-z\x80-\U0010FFFF]+")
SPANS = "array<struct<start: int, end: int>>"


def table(items: list[tuple], window: int) -> tuple:
    """The automaton of (id, text) items as plain data, with what its states say about hits.

    ``home`` maps every state of ``window`` words or more to the state of its last ``window`` words,
    ``whole`` every state to the longest short item that ends it (0 for none), and ``owners`` the
    states of windows and short items to the places of their items in the list.
    """
    numbers, built = {}, Automaton()
    sequences = [[numbers.setdefault(w, len(numbers)) for w in words(text)] for _, text in items]
    ends = [built.add(s) for s in sequences]
    home, whole, owners = [0] * len(built.length), [0] * len(built.length), {}
    for place, (sequence, end) in enumerate(zip(sequences, ends)):
        if 0 < len(sequence) < window:
            whole[end] = end
            owners.setdefault(end, set()).add(place)
    for state in sorted(range(1, len(home)), key=built.length.__getitem__):
        link = built.link[state]
        if built.length[state] >= window:
            home[state] = home[link] or state
        whole[state] = whole[state] or whole[link]
    for place, sequence in enumerate(sequences):
        state = 0
        for symbol in sequence:
            state = built.step(state, symbol)
            if home[state]:
                owners.setdefault(home[state], set()).add(place)
    owners = {state: sorted(places) for state, places in owners.items()}
    return numbers, built.length, built.link, built.symbol, built.after, built.more, home, whole, owners


def hits(found: list[bytes], automaton: tuple, window: int) -> tuple[list[list[int]], set[int]]:
    """Spans [start, end) of the words that items hold, in order and apart, and the places of those items."""
    numbers, length, link, symbols, after, more, home, whole, owners = automaton
    spans, states = [], set()
    state = size = 0
    for at, symbol in enumerate(map(numbers.get, found)):
        if symbol is None:
            state = size = 0
            continue
        while True:
            if symbols[state] == symbol:
                state = after[state]
                size += 1
                break
            if state in more and symbol in more[state]:
                state = more[state][symbol]
                size += 1
                break
            if not state:
                break
            state = link[state]
            size = length[state]
        short = whole[state] if size == length[state] else whole[link[state]]
        if size >= window or short:
            start = at + 1 - (size if size >= window else length[short])
            if size >= window:
                states.add(home[state])
            while short:
                states.add(short)
                short = whole[link[short]]
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append([start, at + 1])
    return spans, {place for state in states for place in owners[state]}


def _merged(spans: Column) -> Column:
    """The same words as spans in order and apart."""
    def take(done, span):
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), take)


def scan(docs: DataFrame, items: DataFrame, window: int = 10, keep: list[str] | None = None, text_col: str = "text",
         item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What every document holds of the test items.

    Returns ``doc`` (a struct of the columns ``keep``, all by default), n_words, spans (the hit words,
    numbered from 0, as ranges [start, end)), n_hit (words in them) and items (distinct ids of the items
    hit, null ids left out). Null texts have no words and items without words never hit. Repeated rows
    come back as often as they went in.

    Items are taken in blocks of ``block_bytes`` of text. Where they fill more than one, documents are
    read once for each block and kept in the shared work folder in between.
    """
    spark, keep = docs.sparkSession, docs.columns if keep is None else keep
    id_type = items.select(column(item_id_col)).schema[0].dataType
    arrow_id, arrow_spans = pa.list_(to_arrow_type(id_type)), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def pass_over(rows: DataFrame, kept: list[str], text: str, block: list) -> DataFrame:
        shared = spark.sparkContext.broadcast(([row.item_id for row in block], table(block, window)))

        def start():
            names, automaton = shared.value

            def run(texts):
                n_words, spans, ids = [], [], []
                for text in texts:
                    split = words(text)
                    found, places = hits(split, automaton, window)
                    n_words.append(len(split))
                    spans.append([{"start": a, "end": b} for a, b in found])
                    ids.append(list({names[p] for p in places} - {None}))
                return [pa.array(n_words, pa.int64()), pa.array(spans, arrow_spans), pa.array(ids, arrow_id)]
            return run
        return from_texts(rows, text, kept, f"n_words bigint, spans {SPANS}, items array<{id_type.simpleString()}>", start)

    first, *others = blocks(items, item_id_col, item_text_col, block_bytes)
    if not others:
        result = pass_over(docs, keep, text_col, first)
    else:
        start = docs.select(F.struct(*map(column, keep)).alias("doc"), column(text_col).alias("text"),
                            F.array().cast(SPANS).alias("spans"), F.array().cast(f"array<{id_type.simpleString()}>").alias("items"))
        for number, block in enumerate([first, *others]):
            seen = pass_over(start, ["doc", "text", "spans", "items"], "text", block)
            start = saved(seen.select("doc.doc", "doc.text", "n_words", F.concat("doc.spans", "spans").alias("spans"),
                                      F.array_union("doc.items", "items").alias("items")), f"items-{number}")
        result = start.select("doc", "n_words", _merged(F.col("spans")).alias("spans"), "items")
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return result.select("doc", "n_words", "spans", n_hit.alias("n_hit"), "items")


def without(text: str | None, spans: list) -> str | None:
    """The text without the characters from the first to the last word of each span."""
    if not len(spans):
        return text
    places = [match.span() for match in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join(kept) + text[at:]


def clean(docs: DataFrame, items: DataFrame, window: int = 10, most: float = 0.5, text_col: str = "text", **names) -> DataFrame:
    """The documents, with their columns, without what they hold of the test items.

    Hit passages are cut out of the texts. Documents with more than the share ``most`` of their
    words hit are left out. ``names`` are further arguments of ``scan``.
    """
    found = scan(docs, items, window, text_col=text_col, **names).filter(F.col("n_hit") <= most * F.col("n_words"))
    cut = F.udf(without, "string", useArrow=True)
    text = cut(F.col("doc").getField(text_col), "spans")
    return found.select(*[text.alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns])
