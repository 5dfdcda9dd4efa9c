"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table hashes a vector to a cell of ``functions`` Gaussian projections, cut
into steps of one width. A query looks into its own cell and into the cells
next to it, in the order in which they are expected to hold near vectors: by
the distances to the cell's walls, ranked once for all queries. What the tables
give is merged, and exact distances rank it.

Rows and queries meet by cell: each row goes to the task that holds its cell of a
table, together with neighbouring cells, and a query to those that hold cells it
looks into. Cells that belong together agree in their first numbers, as many as it
takes to keep them small; what is still crowded is split. A task returns at most
``nearest`` rows per query, so no candidate pairs are stored or shuffled.

Cells hold near rows reliably only up to some distance, which follows from their
width and is measured on random pairs. A query that lacks neighbours within that
distance, as it lies away from the others or the table is small, is afterwards
compared with all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import column, saved

ROWS_EACH = 8_000
QUERIES_EACH = 1_000
SAMPLE_ROWS = 2_000
REACH_PAIRS = 1_000
LEAST_CHANCE = 0.95
# How many times fewer rows agree in one more number of their cells, at the default width.
FEWER_EACH = 1.8


def probe_order(functions: int, probes: int) -> np.ndarray:
    """Sets of steps to neighbouring cells, most promising first, as ranks of wall distances.

    Ranks 0..2*functions-1 sort the distances of a point to its cell's walls. A
    set's score is the sum of its walls' expected squared distances. Unused
    places hold 2*functions. Rank r and its mirror image are walls of one
    projection and never come together.
    """
    n, k = 2 * functions, functions
    near = [(j * (j + 1)) / (4 * (k + 1) * (k + 2)) for j in range(1, k + 1)]
    far = [1 - m / (k + 1) + m * (m + 1) / (4 * (k + 1) * (k + 2)) for m in range(k, 0, -1)]
    expected = near + far
    found, heap = [()], [(expected[0], (0,))]
    while heap and len(found) < probes:
        score, ranks = heappop(heap)
        if all(n - 1 - r not in ranks for r in ranks):
            found.append(ranks)
        last = ranks[-1]
        if last + 1 < n:
            heappush(heap, (score + expected[last + 1], (*ranks, last + 1)))
            heappush(heap, (score - expected[last] + expected[last + 1], (*ranks[:-1], last + 1)))
    widest = max(1, *map(len, found))
    return np.array([[*ranks, *[n] * (widest - len(ranks))] for ranks in found])


@dataclass
class Hashing:
    """The tables' projections, offsets and cell numbers' multipliers, and the probe order."""
    width: float
    directions: np.ndarray  # (tables, dimensions, functions)
    offsets: np.ndarray     # (tables, functions)
    factors: np.ndarray     # (tables, functions): a cell's key is the sum of its numbers times these
    order: np.ndarray

    @classmethod
    def drawn(cls, dimensions: int, width: float, tables: int, functions: int, probes: int, seed: int) -> Hashing:
        rng = np.random.default_rng(seed)
        return cls(width, rng.normal(size=(tables, dimensions, functions)), rng.random((tables, functions)),
                   rng.integers(-2**62, 2**62, (tables, functions)), probe_order(functions, probes))

    def cells(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the vectors' cells, and the places within them (0 to 1 per projection)."""
        place = vectors @ self.directions[table] / self.width + self.offsets[table]
        number = np.floor(place)
        return (number.astype(np.int64) * self.factors[table]).sum(1), place - number

    def probed(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Keys of the cells to look into, one row per vector."""
        own, place = self.cells(vectors, table)
        walls = np.concatenate([place, 1 - place], 1)
        steps = np.concatenate([-self.factors[table], self.factors[table]])[np.argsort(walls, 1, kind="stable")]
        steps = np.concatenate([steps, np.zeros((len(steps), 1), np.int64)], 1)
        return own[:, None] + steps[:, self.order].sum(2)

    def joined(self, numbers: int) -> Hashing:
        """The same tables with cells that agree in their first ``numbers`` numbers joined to one."""
        return replace(self, factors=self.factors * (np.arange(self.factors.shape[1]) < numbers))

    def reach(self, seed: int) -> float:
        """The distance up to which a row is found with a chance of at least ``LEAST_CHANCE``."""
        rng = np.random.default_rng(seed)
        tables, dimensions, _ = self.directions.shape
        start, way = rng.normal(size=(2, REACH_PAIRS, dimensions))
        start *= 10 * self.width  # far apart, so that places within cells are even
        way *= self.width / np.linalg.norm(way, axis=1, keepdims=True)
        probed = [self.probed(start, t) for t in range(tables)]
        reached = 0.0
        for share in np.arange(1, 65) / 32:
            cells = [self.cells(start + share * way, t)[0] for t in range(tables)]
            found = np.any([(p == c[:, None]).any(1) for p, c in zip(probed, cells)], axis=0)
            if found.mean() < LEAST_CHANCE:
                break
            reached = share * self.width
        return float(reached)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(table: pa.Table | pa.RecordBatch, size: int) -> np.ndarray:
    vectors = table["v"]
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy().astype(float).reshape(-1, size)


def _placed(rows: DataFrame, keys: Callable[[np.ndarray, int], np.ndarray], tables: int, size: int) -> DataFrame:
    """Every row once for each table and distinct key that ``keys`` gives it: t, key, id and v."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, size)
            for t in range(tables if len(x) else 0):
                found = np.sort(keys(x, t).reshape(len(x), -1), axis=1)
                fresh = np.concatenate([np.ones((len(x), 1), bool), found[:, 1:] != found[:, :-1]], 1)
                for at in range(0, len(x), 1000):
                    own = np.nonzero(fresh[at:at + 1000])
                    some = batch.take(pa.array(own[0] + at))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own[0]), t, np.int32)), pa.array(found[at:at + 1000][own]),
                                                      some["id"], some["v"]], ["t", "key", "id", "v"])
    return rows.select("id", "v").mapInArrow(place, f"t int, key bigint, id {rows.schema['id'].dataType.simpleString()}, v {rows.schema['v'].dataType.simpleString()}")


def _split(rows: DataFrame, queries: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides with parts r and q, so that no meeting of ``keys``, r and q holds too many rows or queries.

    Crowded rows are dealt to parts and meet every query, and the other way round.
    """
    def parts(side: DataFrame, name: str, most: int) -> DataFrame:
        return side.groupBy(*keys).agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    sizes = parts(rows, "rows", ROWS_EACH).join(parts(queries, "queries", QUERIES_EACH), keys)

    def dealt(count: str):
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    return (rows.join(sizes, keys).select(*keys, "id", "v", dealt("rows").alias("r"), every("queries").alias("q")),
            queries.join(sizes, keys).select(*keys, "id", "v", dealt("queries").alias("q"), every("rows").alias("r")))


def _best(rows: DataFrame, queries: DataFrame, keys: list[str], nearest: int, size: int,
          candidates: Callable[[np.ndarray, np.ndarray, int], np.ndarray] | None) -> DataFrame:
    """query_id, vec_id and score of each query's ``nearest`` rows among those that it meets by ``keys``.

    ``candidates`` tells which of a meeting's rows each query may take, all without it.
    """
    def look(key: tuple[pa.Scalar, ...], queries: pa.Table, table: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if queries.num_rows and table.num_rows:
            asked, x = _matrix(queries, size), _matrix(table, size)
            ids, norms = np.array(table["id"].to_pylist()), (x * x).sum(1)
            near = candidates(asked, x, key[0].as_py()) if candidates else None
            for row, query_id in enumerate(queries["id"].to_pylist()):
                some, vector = np.flatnonzero((ids != query_id) & (True if near is None else near[row])), asked[row]
                if len(some) > nearest:
                    # Keeps all that rounding could place among the nearest.
                    rough, slack = norms[some] - 2 * (x[some] @ vector), 1e-9 * (norms[some].max() + norms.max())
                    some = some[rough <= np.partition(rough, nearest - 1)[nearest - 1] + slack]
                exact = np.sqrt(((x[some] - vector) ** 2).sum(1))
                best = np.lexsort((ids[some], exact))[:nearest]
                found += [(query_id, ids[i].item(), float(d)) for i, d in zip(some[best], exact[best])]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(columns[0], queries["id"].type), pa.array(columns[1], table["id"].type),
                         pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])

    rows, queries = _split(rows, queries, keys)
    kind, where = rows.schema["id"].dataType.simpleString(), [*keys, "r", "q"]
    tasks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (queries.repartition(tasks, *where).groupBy(*where).cogroup(rows.repartition(tasks, *where).groupBy(*where))
                    .applyInArrow(look, f"query_id {kind}, vec_id {kind}, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest)


def search(vectors: DataFrame, is_query: Column, nearest: int = 10, tables: int = 6, functions: int = 12,
           probes: int = 250, cell: float = 3.0, seed: int = 7, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The ``nearest`` other rows found for every query row, by Euclidean distance.

    ``cell`` is the cell width in standard deviations of the projections, which
    are estimated from at most ``SAMPLE_ROWS`` rows chosen by a hash of their id.
    Vectors that are null, zero, not finite or of another length than the
    sample's commonest take no part. Every other row is hashed and can be found.
    A query gets fewer than ``nearest`` rows only if there are no more.

    Returns query_id, rank (from 1), vec_id, score (the distance, in double
    precision) and compared_all (whether the query had to be compared with all
    rows), ties to the smaller vec_id. A row never finds rows with its own id.
    """
    vector = column(vector_col)
    rows = vectors.select(column(id_col).alias("id"), vector.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(usable(F.col("v")) & F.col("id").isNotNull())
    taken = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toArrow()["v"].to_pylist()
    lengths = [len(v) for v in taken] or [1]
    size = max(sorted(set(lengths)), key=lengths.count)
    sample = np.array([v for v in taken if len(v) == size], float).reshape(-1, size)
    spread = float(np.sqrt(sample.var(0).sum())) if len(sample) > 1 else 0.0
    hashing = Hashing.drawn(size, cell * spread or 1.0, tables, functions, probes, seed)
    reach = hashing.reach(seed)
    rows = saved(rows.filter(F.size("v") == size), "vectors")
    asking = rows.filter("asks").select("id", "v")

    def candidates(asked: np.ndarray, x: np.ndarray, t: int) -> np.ndarray:
        keys, at = np.unique(hashing.cells(x, t)[0], return_inverse=True)
        probed = hashing.probed(asked, t)
        place = np.minimum(np.searchsorted(keys, probed), len(keys) - 1)
        hit = np.zeros((len(asked), len(keys)), bool)
        query, probe = np.nonzero(keys[place] == probed)
        hit[query, place[query, probe]] = True
        return hit[:, at]

    numbers = int(np.clip(np.ceil(np.log(max(rows.count(), 1) / ROWS_EACH) / np.log(FEWER_EACH)), 0, functions))
    joined = hashing.joined(numbers)
    held = _placed(rows, lambda x, t: joined.cells(x, t)[0], tables, size)
    visits = _placed(asking, joined.probed, tables, size)
    found = saved(_best(held, visits, ["t", "key"], nearest, size, candidates), "near")

    # Queries that may have nearer rows outside the cells that they looked into.
    sure = found.filter((F.col("rank") == nearest) & (F.col("score") <= reach)).select("query_id")
    unsure = saved(asking.join(sure, F.col("id") == F.col("query_id"), "left_anti"), "unsure")
    one = F.lit(0).alias("t")
    rest = _best(rows.select(one, "id", "v"), unsure.select(one, "id", "v"), ["t"], nearest, size, None)
    parts = found.join(sure, "query_id", "left_semi").withColumn("compared_all", F.lit(False)).unionByName(rest.withColumn("compared_all", F.lit(True)))
    return parts.select("query_id", "rank", "vec_id", "score", "compared_all")
