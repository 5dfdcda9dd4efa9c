"""How far a trait's z-scores contradict the panel's correlations.

Z-scores of a locus vary together as their variants do. If they are one draw from a
normal distribution with covariance (1 - s) R + s I, the likeliest s measures the
contradiction: near 0 the correlations R explain how the z-scores vary together, near 1
they explain nothing, because of a panel of another population or of swapped alleles. The
eigenvectors of R turn this into a search over one number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import ld as M
from . import susie as S
from .harmonise import trait_n
from .modules import ship_by_value

LEAST_MISMATCH = 0.001
STEPS = 400


def mismatch(t: np.ndarray, R: np.ndarray) -> float | None:
    """The likeliest s from 0.001 to 1 for the z-scores ``t``; None if no two variants are correlated."""
    if not np.any(R - np.diag(R.diagonal())):
        return None
    values, vectors = np.linalg.eigh(R)
    values, power = np.maximum(values, 0), (vectors.T @ t) ** 2

    def loss(s):
        variance = values + np.outer(s, 1 - values)
        return (np.log(variance) + power / variance).sum(axis=1)
    # Even steps and steps that grow from the least value find the valley; narrower grids go down in it.
    grid = np.sort(np.append(np.linspace(LEAST_MISMATCH, 1, STEPS), np.geomspace(LEAST_MISMATCH, 1, STEPS)))
    while True:
        best = int(np.argmin(loss(grid)))
        low, high = grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]
        if high - low < 1e-10:
            return float(grid[best])
        grid = np.linspace(low, high, 41)


def strongest(z: str) -> Column:
    """Of several z-scores the one greatest in absolute value, the positive one of two."""
    return F.max_by(z, F.struct(F.abs(z), F.col(z)))


def matrix_rows(member_idx: DataFrame, ld: DataFrame, group: str = "cpg") -> DataFrame:
    """The stored matrix row of each member of a group: ``_key`` (the group), i, and j and r as arrays.

    The matrix is packed once and its rows travel whole, which is far less work than to look for every
    entry in every group. So ``j`` also names variants outside the group: ``dense`` and ``places`` tell them.
    ``ld`` holds entries or tiles.
    """
    entries = F.sort_array(F.collect_list(F.struct("j", "r"))).alias("e")
    if "values" in ld.columns:
        rows = M.submatrix(member_idx, ld, group).groupBy(F.col(group).alias("_key"), "i").agg(entries)
    else:
        members = member_idx.select(F.col(group).alias("_key"), F.col("idx").alias("i")).filter("_key is not null")
        rows = members.join(ld.filter("j is not null").groupBy("i").agg(entries), "i")
    return rows.select("_key", "i", F.col("e.j").alias("j"), F.col("e.r").alias("r"))


def unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries i, j and r of packed rows."""
    if not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    i = np.repeat(rows["i"].to_numpy(dtype=np.int64), rows["j"].map(len).to_numpy())
    return i, np.concatenate(rows["j"].to_list()).astype(np.int64), np.concatenate(rows["r"].to_list())


def entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``unpacked`` for an Arrow table."""
    j, r = (rows[c].combine_chunks() for c in ("j", "r"))
    return np.repeat(rows["i"].to_numpy(), pc.list_value_length(j).to_numpy(zero_copy_only=False)), j.flatten().to_numpy(), r.flatten().to_numpy(zero_copy_only=False)


def places(idx: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which entries lie among the sorted variants ``idx``, and the places of their i and j there."""
    a, b = (np.minimum(np.searchsorted(idx, x), len(idx) - 1) for x in (i, j))
    inside = (idx[a] == i) & (idx[b] == j)
    return inside, a[inside], b[inside]


def dense(idx: np.ndarray, i: np.ndarray, j: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Dense symmetric matrix over sorted ``idx`` from upper-triangle entries; unit diagonal."""
    R = np.zeros((len(idx), len(idx)))
    inside, a, b = places(idx, i, j)
    R[a, b] = R[b, a] = r[inside]
    np.fill_diagonal(R, 1.0)
    return R


def panel_consistency(matched: DataFrame, ld: DataFrame) -> DataFrame:
    """Per trait: its distinct variants with a finite z-score and their mismatch ``s`` with the correlations.

    Of several rows of a variant the strongest counts. Traits without a sample size of at least 3 are
    left out. ``s`` is null if no two variants of the trait are correlated.
    """
    ship_by_value(S.__name__, __name__)
    finite = matched.filter(~F.isnan("Z") & (F.abs("Z") < float("inf")))
    rows = (finite.groupBy("cpg", "idx").agg(strongest("Z").alias("Z"))
                  .join(trait_n(matched).filter("n >= 3").select("cpg", "n"), "cpg"))

    def measure(key: tuple, rows: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"cpg": [], "variants": [], "s": []})
        rows = rows.sort_values("idx")
        R = dense(rows["idx"].to_numpy(dtype=np.int64), *unpacked(entries))
        s = mismatch(S.shrink_z(rows["Z"].to_numpy(dtype=float), float(rows["n"].iloc[0])), R)
        return pd.DataFrame({"cpg": [key[0]], "variants": [len(rows)], "s": [np.nan if s is None else s]})
    entries = matrix_rows(rows.select("cpg", "idx"), ld)
    found = rows.groupBy("cpg").cogroup(entries.groupBy("_key")).applyInPandas(measure, "cpg string, variants bigint, s double")
    return found.select("cpg", "variants", F.nanvl("s", F.lit(None).cast("double")).alias("s"))
