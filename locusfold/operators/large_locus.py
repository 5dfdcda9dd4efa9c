"""Fine-mapping of a locus whose correlation matrix fits into no single worker.

The matrix stays on the executors as square tiles. The model is that of ``susie``,
effect by effect in the same order; all it asks of the matrix are products with one
number per variant, and each of those is a Spark job. Only such vectors pass through
the driver: a locus is a window of fixed width on the genome, which bounds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import finemap as FM
from . import ld as M
from . import susie as S
from .consistency import strongest
from .harmonise import resolve_duplicates
from .modules import ship_by_value


class TiledMatrix:
    """The symmetric correlation matrix of sorted variants ``idx`` with a unit diagonal, in tiles on the executors.

    ``ld`` holds the panel's correlations as entries or as tiles.
    """

    def __init__(self, ld: DataFrame, idx: np.ndarray, side: int = M.TILE_SIDE):
        ship_by_value(__name__)
        self.idx, self.side = idx, side
        self.blocks, self.row = np.unique(idx // side, return_inverse=True)
        spark = ld.sparkSession
        if "values" not in ld.columns:
            wanted = spark.createDataFrame(pd.DataFrame({"idx": idx}))
            ld = M.tiles(ld.join(wanted.select(F.col("idx").alias("i")), "i", "left_semi")
                           .join(wanted.select(F.col("idx").alias("j")), "j", "left_semi"), side)
        blocks = spark.createDataFrame(pd.DataFrame({"block": self.blocks}))
        inside = (ld.join(blocks.select(F.col("block").alias("block_row")), "block_row", "left_semi")
                    .join(blocks.select(F.col("block").alias("block_col")), "block_col", "left_semi"))
        # Tiles of one block row lie together, so each task returns few sums. Lost ones are computed again.
        self.tiles = inside.repartition("block_row").persist()
        self.stored = np.zeros(len(idx))
        diagonal = F.transform(F.sequence(F.lit(0), F.lit(side - 1)), lambda k: F.get("values", k * (side + 1)))
        for block, values in self.tiles.filter("block_row = block_col").select("block_row", diagonal).collect():
            at = self.blocks[self.row] == block
            self.stored[at] = np.array(values)[idx[at] % side]

    def diagonal(self) -> np.ndarray:
        return np.ones(len(self.idx))

    def _spread(self, x: np.ndarray) -> np.ndarray:
        """A number per variant, laid out by block."""
        spread = np.zeros((len(self.blocks), self.side))
        spread[self.row, self.idx % self.side] = x
        return spread

    def _each(self, x: np.ndarray, compute: Callable[..., tuple]) -> list[tuple]:
        """What ``compute`` finds in every batch of tiles: numbers, and an array for each.

        It gets the tiles' places among the block rows, the parts of ``x`` at their rows and columns, and their values.
        """
        spread, blocks, side = self._spread(x), self.blocks, self.side

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    row, col = (np.searchsorted(blocks, batch.column(c).to_numpy()) for c in ("block_row", "block_col"))
                    values = batch.column("values").flatten().to_numpy().reshape(-1, side, side)
                    keys, found = compute(row, spread[row], spread[col], values)
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([f.tobytes() for f in found], pa.binary())],
                                                     ["key", "found"])
        rows = self.tiles.select("block_row", "block_col", "values").mapInArrow(run, "key bigint, found binary").collect()
        return [(key, np.frombuffer(found)) for key, found in rows]

    def __matmul__(self, x: np.ndarray) -> np.ndarray:
        def products(row, _, cols, tiles):
            distinct, place = np.unique(row, return_inverse=True)
            sums = np.zeros((len(distinct), tiles.shape[1]))
            np.add.at(sums, place, np.einsum("tij,tj->ti", tiles, cols))
            return distinct, sums
        total = np.zeros((len(self.blocks), self.side))
        if x.any():
            for block, found in self._each(x, products):
                total[block] += found
        return total[self.row, self.idx % self.side] + (1 - self.stored) * x

    def least_correlation(self, members: np.ndarray) -> float:
        """The smallest absolute correlation among some variants; absent ones are 0."""
        def pairs(_, rows, cols, tiles):
            both = (rows[:, :, None] * cols[:, None, :] > 0) & (tiles != 0)
            return [int(both.sum())], [np.abs(tiles[both]).min(initial=1)]
        chosen = np.zeros(len(self.idx))
        chosen[members] = 1
        found = self._each(chosen, pairs)
        # Variants without a stored correlation with themselves still have one of 1.
        present = sum(n for n, _ in found) + int((self.stored[members] == 0).sum())
        return min(float(least[0]) for _, least in found) if present == len(members) ** 2 else 0.0

    def close(self) -> None:
        self.tiles.unpersist()


def fit_large_locus(matched: DataFrame, ld: DataFrame, L: int = S.DEFAULT_L, coverage: float = S.DEFAULT_COVERAGE,
                    min_abs_corr: float = S.DEFAULT_MIN_ABS_CORR, on_duplicate: str = "fail", **model) -> DataFrame:
    """Fit table of one trait, as ``finemap.fit_susie`` gives it, with the matrix spread over the executors.

    ``matched`` holds the trait's harmonised rows, ``ld`` the panel's correlations as entries or tiles.
    ``model`` takes further arguments of ``susie.susie_rss``. The fit happens in this call.
    """
    rows = resolve_duplicates(matched, on_duplicate)
    cpg, n = rows.agg(F.first("cpg"), F.bround(F.median("samplesize"), 0)).first()
    table = rows.groupBy("idx").agg(strongest("Z").alias("Z"), F.count(F.lit(1)).alias("copies")).toPandas().sort_values("idx")
    idx, copies = table["idx"].to_numpy(dtype=np.int64), table["copies"].to_numpy(dtype=float)
    shared = {} if copies.max() == 1 else dict(prior=copies / copies.sum(), L=min(L, int(copies.sum())))
    matrix = TiledMatrix(ld, idx)
    try:
        if copies.max() > 1 and on_duplicate != "repeat":
            found = [FM.status_row(cpg, cpg, "DUPLICATE_IDX")]
        elif not matrix.stored.any():
            found = [FM.status_row(cpg, cpg, "NO_LD")]
        else:
            fit = S.susie_rss(table["Z"].to_numpy(dtype=float), matrix, n, **{"L": L, **model, **shared})
            found = FM.trait_rows(cpg, cpg, idx, matrix, fit, dict(coverage=coverage, min_abs_corr=min_abs_corr), copies)
    except ValueError as error:
        found = [FM.status_row(cpg, cpg, f"FAILED: {type(error).__name__}: {error}")]
    finally:
        matrix.close()
    return matched.sparkSession.createDataFrame([tuple(row[c] for c in FM.FIT_SCHEMA.names) for row in found], FM.FIT_SCHEMA)
