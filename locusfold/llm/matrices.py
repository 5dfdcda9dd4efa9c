"""Packed token-id matrices: documents as fixed-width rows of ids, ready for training.

A task packs the documents it reads in blocks of about ``BLOCK_TOKENS`` tokens.
Pieces go longest first into the row with the least room that still holds them;
a segment tree over the possible rooms finds that row. Nothing is shuffled, and
a task holds one block of ids at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .tables import column
from .tokens import Encoder

BLOCK_TOKENS = 1 << 23


class Rooms:
    """Segment tree over 0..capacity: how many open rows have each amount of room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def least(self, size: int) -> int | None:
        """The smallest room of at least ``size`` that some row has."""
        node = self.leaves + size
        if self.count[node]:
            return size
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node *= 2
                    node += not self.count[node]
                return node - self.leaves
            node >>= 1
        return None


def fill_rows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Best-fit-decreasing: the pieces of each row, by their numbers."""
    rooms, with_room, rows = Rooms(capacity), [[] for _ in range(capacity + 1)], []
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room = rooms.least(sizes[piece])
        if room is None:
            room = capacity
            rows.append([piece])
            row = len(rows) - 1
        else:
            row = with_room[room].pop()
            rooms.add(room, -1)
            rows[row].append(piece)
        if left := room - sizes[piece]:
            with_room[left].append(row)
            rooms.add(left, 1)
    return rows


def matrices(docs: DataFrame, tokenizer: str, width: int = 2048, rows_each: int = 64, end_id: int = 0,
             pad_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, packed into matrices of ``width`` columns.

    A document is its text's ids and ``end_id`` (a null text: ``end_id`` alone).
    Documents longer than ``width`` are cut into pieces of ``width`` tokens, the
    last one shorter; no token is lost. Repeated rows are packed each on their
    own; no documents give no matrices.

    Returns one row per matrix of at most ``rows_each`` rows:

    * n_rows, width
    * ids: the matrix row by row, ``id_bytes`` bytes per id, little-endian
    * position_ids: as ids, 2 or 4 bytes each; counts from 0 again at every segment
    * cu_seqlens: where segments begin in the flattened matrix, and its end.
      What is left free in a row is ``pad_id`` and a segment of its own.
    * segments: per segment the document id, its piece number and length; padding
      has piece -1.
    """
    kind = docs.schema[id_col].dataType
    segment = T.StructType([T.StructField(id_col, kind), T.StructField("piece", T.IntegerType()),
                            T.StructField("length", T.IntegerType())])
    schema = T.StructType([
        T.StructField("n_rows", T.IntegerType()), T.StructField("width", T.IntegerType()),
        T.StructField("id_bytes", T.IntegerType()), T.StructField("ids", T.BinaryType()),
        T.StructField("position_ids", T.BinaryType()), T.StructField("cu_seqlens", T.ArrayType(T.IntegerType())),
        T.StructField("segments", T.ArrayType(segment))])
    end = end_id.to_bytes(4, "little")
    place = np.dtype("<u2" if width <= 1 << 16 else "<u4")

    def block(ids: list[pa.Array], owner: list[int], number: list[int], parts: list[bytes],
              kept: np.dtype) -> Iterator[pa.RecordBatch]:
        ids = pa.concat_arrays(ids)
        sizes = [len(part) // 4 for part in parts]
        rows = fill_rows(sizes, width)
        for first in range(0, len(rows), rows_each):
            cells, lengths, owners, numbers = [], [], [], []
            for row in rows[first:first + rows_each]:
                cells += [parts[i] for i in row]
                lengths += [sizes[i] for i in row]
                owners += [owner[i] for i in row]
                numbers += [number[i] for i in row]
                if free := width - sum(sizes[i] for i in row):
                    cells.append(pad_id.to_bytes(4, "little") * free)
                    lengths.append(free)
                    owners.append(None)
                    numbers.append(-1)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            positions = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
            segments = pa.StructArray.from_arrays(
                [ids.take(pa.array(owners, pa.int32())), pa.array(numbers, pa.int32()), pa.array(lengths, pa.int32())],
                [id_col, "piece", "length"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([ends[-1] // width], pa.int32()), pa.array([width], pa.int32()),
                 pa.array([kept.itemsize], pa.int32()),
                 pa.array([np.frombuffer(b"".join(cells), "<u4").astype(kept).tobytes()], pa.binary()),
                 pa.array([positions.astype(place).tobytes()], pa.binary()),
                 pa.array([ends.astype(np.int32)], pa.list_(pa.int32())),
                 pa.ListArray.from_arrays(pa.array([0, len(segments)], pa.int32()), segments)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer)
        kept = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        ids, owner, number, parts, docs_before, tokens = [], [], [], [], 0, 0
        for batch in batches:
            ids.append(batch.column(0))
            for row, text in enumerate(batch.column(1).to_pylist()):
                data = encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(data), 4 * width)):
                    owner.append(docs_before + row)
                    number.append(piece)
                    parts.append(data[at:at + 4 * width])
                tokens += len(data) // 4
                if tokens >= BLOCK_TOKENS:
                    yield from block(ids, owner, number, parts, kept)
                    owner, number, parts, tokens = [], [], [], 0
            docs_before += len(batch)
            if not parts:
                ids, docs_before = [], 0
        if parts:
            yield from block(ids, owner, number, parts, kept)

    return docs.select(column(id_col).alias("id"), column(text_col).alias("text")).mapInArrow(run, schema)
