"""Best-fit packing of documents into fixed-length token sequences, in merge rounds.

Every input partition is packed where it is read: its pieces go, longest first,
into the fullest sequence that still has room. Full and nearly full sequences
are final. The underfull ones become the items of the next round, in which fewer
tasks each pack the leftovers of several earlier ones, until one task is left or
a round saves no sequence. A task opens its leftovers and packs their pieces
anew where that takes fewer sequences. Only leftovers ever move between tasks, and a task
never gets more than ``ITEMS_PER_TASK`` of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import column, saved
from .tokens import Encoder

MERGED_TASKS = 8
ITEMS_PER_TASK = 200_000


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items by bin: longest first, each into the bin with the least room that holds it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has exactly r left
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        left = room - size
        if left:
            with_room[left].append(at)
            rooms |= 1 << left
    return bins


def _packed(sizes: list[int], members: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """One row per bin with the members of its items, in packing order, and the bin's size."""
    bins = best_fit(sizes, capacity)
    ordered = members.take(pa.array([i for own in bins for i in own], pa.int32()))
    ends, counts = [0], ordered.value_lengths().to_pylist()
    at = 0
    for own in bins:
        ends.append(ends[-1] + sum(counts[at:at + len(own)]))
        at += len(own)
    rows = ordered.flatten()
    before = np.concatenate([[0], np.cumsum(rows.field("length").to_numpy())])
    offsets = before[:-1] - np.repeat(before[ends[:-1]], np.diff(ends))
    fields = [rows.field(i) for i in range(rows.type.num_fields - 1)] + [pa.array(offsets, pa.int64())]
    return pa.RecordBatch.from_arrays(
        [pa.array([sum(sizes[i] for i in own) for own in bins], pa.int32()),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(rows.type)))],
        ["size", "members"])


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text", slack: int | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    A document is its text's ids (``tokenizer`` names the tokenizer file) and
    ``end_id``; a null text counts as empty, so it holds ``end_id`` alone. Only
    documents longer than ``capacity`` are cut. Repeated rows are packed each on
    their own, and null ids are kept. A sequence with at most ``slack`` free
    tokens (by default a thousandth of ``capacity``) is final at once.

    Returns one row per piece: the id column, piece (from 0), start (the
    document's tokens before it), length, ids_crc32, sequence_id and offset (its
    place in the sequence). No documents give no rows.
    """
    slack = capacity // 1000 if slack is None else slack
    kind = docs.schema[id_col].dataType
    piece = T.StructType([T.StructField("id", kind), T.StructField("piece", T.IntegerType()),
                          T.StructField("start", T.LongType()), T.StructField("length", T.IntegerType()),
                          T.StructField("ids_crc32", T.LongType()), T.StructField("offset", T.LongType())])
    schema = T.StructType([T.StructField("size", T.IntegerType()), T.StructField("members", T.ArrayType(piece))])
    end = end_id.to_bytes(4, "little")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, own, fields = Encoder.of(tokenizer), [], [[], [], [], []]
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append(row)
                    for values, value in zip(fields, (number, at // 4, len(part) // 4, zlib.crc32(part))):
                        values.append(value)
            own.append(batch.column(0).take(pa.array(rows, pa.int32())))
        if fields[0]:
            members = pa.StructArray.from_arrays(
                [pa.concat_arrays(own), pa.array(fields[0], pa.int32()), pa.array(fields[1], pa.int64()),
                 pa.array(fields[2], pa.int32()), pa.array(fields[3], pa.int64()), pa.array([0] * len(fields[0]), pa.int64())],
                ["id", "piece", "start", "length", "ids_crc32", "offset"])
            single = pa.ListArray.from_arrays(pa.array(range(len(members) + 1), pa.int32()), members)
            yield _packed(fields[2], single, capacity)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            own = pa.concat_arrays([batch.column(1) for batch in batches])
            merged = _packed([size for batch in batches for size in batch.column(0).to_pylist()], own, capacity)
            pieces = own.flatten()
            single = pa.ListArray.from_arrays(pa.array(range(len(pieces) + 1), pa.int32()), pieces)
            opened = _packed(pieces.field("length").to_pylist(), single, capacity)
            yield min(merged, opened, key=len)

    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    bins = saved(texts.mapInArrow(first, schema).withColumn("task", F.spark_partition_id()), "packed")
    tasks = (bins.agg(F.max("task")).first()[0] or 0) + 1
    final, bins = [], bins.drop("task")
    under = F.col("size") < capacity - slack
    left = bins.filter(under).count()
    while left > 1:
        merged_tasks = max(-(-tasks // MERGED_TASKS), -(-left // ITEMS_PER_TASK))
        merged = saved(bins.filter(under).repartition(merged_tasks).mapInArrow(merge, schema), "packed")
        final.append(bins.filter(~under))
        now = merged.count()
        bins, stuck, left = merged, now == left and merged_tasks == tasks, merged.filter(under).count()
        if merged_tasks == 1 or stuck:
            break
        tasks = merged_tasks
    rows = reduce(DataFrame.unionAll, [*final, bins])
    return (rows.withColumn("sequence_id", F.monotonically_increasing_id()).select("sequence_id", F.explode("members").alias("m"))
                .select(F.col("m.id").alias(id_col), "m.piece", "m.start", F.col("m.length").cast("bigint").alias("length"),
                        "m.ids_crc32", "sequence_id", "m.offset"))
