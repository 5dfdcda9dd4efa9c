"""Operators on the panel's sparse correlation (LD) matrix.

The matrix is stored as (i, j, r) rows of its upper triangle with the
diagonal (i <= j); absent pairs mean r = 0. Per-trait sub-matrices are cut
with two joins (rows by ``i``, then columns by ``j``), never by building all
member x member pairs of a trait: only stored entries are touched.

The matrix can also be kept as square tiles of the full symmetric form, so that a
locus reads a few arrays instead of very many rows. ``submatrix`` and all that builds
on it take either form.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TILE_SIDE = 128
TILES = "block_row bigint, block_col bigint, values array<double>"


def tiles(ld: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """The full symmetric matrix cut into ``side`` x ``side`` tiles: block_row, block_col and the values row by row.

    ``ld`` is an upper triangle. Tiles without a nonzero entry are absent. Entries move once, to
    the task that fills their tile; it also turns the tile over to the other side of the diagonal.
    """
    def fill(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
        row, col = (k.as_py() for k in key)
        tile = np.zeros((side, side))
        a, b, r = (entries[c].to_numpy() for c in ("a", "b", "r"))
        tile[a, b] = r
        if row == col:
            tile[b, a] = r
            return pa.table({"block_row": [row], "block_col": [col], "values": [tile.ravel()]})
        return pa.table({"block_row": [row, col], "block_col": [col, row], "values": [tile.ravel(), tile.T.ravel()]})

    def block(col: str):
        return F.floor(F.col(col) / side)
    placed = ld.filter("r != 0").select(block("i").alias("block_row"), block("j").alias("block_col"), F.pmod("i", F.lit(side)).alias("a"),
                                        F.pmod("j", F.lit(side)).alias("b"), "r")
    return placed.groupBy("block_row", "block_col").applyInArrow(fill, TILES)


def _tiled_submatrix(member_idx: DataFrame, tiled: DataFrame, group: str, side: int) -> DataFrame:
    """``submatrix`` from tiles: each meets the members of its rows and those of its columns, block by block."""
    places = member_idx.groupBy(group, F.floor(F.col("idx") / side).alias("block")).agg(
        F.sort_array(F.collect_set(F.pmod("idx", F.lit(side)).cast("int"))).alias("places"))
    rows = places.select(group, F.col("block").alias("block_row"), F.col("places").alias("a"))
    cols = places.select(group, F.col("block").alias("block_col"), F.col("places").alias("b"))
    met = rows.join(tiled.filter("block_row <= block_col"), "block_row").join(cols, [group, "block_col"])
    pairs = F.flatten(F.transform("a", lambda a: F.transform("b", lambda b: F.struct(
        (F.col("block_row") * side + a).alias("i"), (F.col("block_col") * side + b).alias("j"), F.get("values", a * side + b).alias("r")))))
    return met.select(group, F.inline(pairs)).filter("i <= j AND r != 0")


def members(matched: DataFrame, group: str = "cpg") -> DataFrame:
    """Distinct (group, idx) of matched locus rows."""
    return matched.select(group, "idx").distinct()


def check_upper_triangle(ld: DataFrame, check_unique: bool = True) -> DataFrame:
    """Fail the job when the stored matrix is not a clean upper triangle.

    A row with i > j is an error (checked row by row, no shuffle). With
    ``check_unique`` a pair stored twice is an error as well; that check
    groups the matrix by pair.
    """
    checked = ld.withColumn(
        "r", F.when(F.col("i") > F.col("j"),
                    F.raise_error(F.concat(F.lit("LD entry below the diagonal: i="), F.col("i").cast("string"),
                                           F.lit(" j="), F.col("j").cast("string"))))
              .otherwise(F.col("r")))
    if not check_unique:
        return checked
    return (checked.groupBy("i", "j")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("r").alias("r"))
            .withColumn("r", F.when(F.col("_n") > 1,
                                    F.raise_error(F.concat(F.lit("LD pair stored twice: i="),
                                                           F.col("i").cast("string"), F.lit(" j="),
                                                           F.col("j").cast("string"))))
                              .otherwise(F.col("r")))
            .drop("_n"))


def symmetrise(ld: DataFrame, storage: str = "upper", check_unique: bool = True) -> DataFrame:
    """Full symmetric matrix in (i, j, r) form.

    ``storage='upper'``: each unordered pair is stored once with i <= j; the
    output adds (j, i) for every off-diagonal entry with the same r.
    ``storage='full'``: both orders are stored; the output is (A + A^T) / 2.
    A pair that is stored in one order only is an error.
    """
    if storage == "upper":
        src = check_upper_triangle(ld, check_unique)
        both = F.when(F.col("i") == F.col("j"), F.array(F.struct(F.col("i"), F.col("j"), F.col("r"))))\
                .otherwise(F.array(F.struct(F.col("i"), F.col("j"), F.col("r")),
                                   F.struct(F.col("j").alias("i"), F.col("i").alias("j"), F.col("r"))))
        return src.select(F.inline(both))
    if storage == "full":
        mirrored = ld.select(F.col("j").alias("i"), F.col("i").alias("j"), "r")
        one_order = F.raise_error(F.concat(F.lit("LD pair stored in one order only: i="), F.col("i").cast("string"),
                                           F.lit(" j="), F.col("j").cast("string"))).cast("double")
        return (ld.unionByName(mirrored).groupBy("i", "j")
                .agg((F.sum("r") / 2).alias("r"), F.count(F.lit(1)).alias("_n"))
                .select("i", "j", F.when(F.col("_n") == 1, one_order).otherwise(F.col("r")).alias("r")))
    raise ValueError("storage must be 'upper' or 'full'")


def upper_half_sums(ld: DataFrame) -> DataFrame:
    """Upper triangle of (A + A^T) / 2 for a matrix stored in both orders; an absent entry is 0."""
    return (ld.groupBy(F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j")).agg(F.sum("r").alias("r"))
            .select("i", "j", F.when(F.col("i") == F.col("j"), F.col("r")).otherwise(F.col("r") / 2).alias("r")))


def submatrix(member_idx: DataFrame, ld: DataFrame, group: str = "cpg", side: int = TILE_SIDE) -> DataFrame:
    """Stored entries (group, i, j, r) with both i and j among the group's members.

    ``ld`` holds entries or tiles; of tiles, nonzero entries come back.
    """
    if "values" in ld.columns:
        return _tiled_submatrix(member_idx, ld, group, side)
    rows = member_idx.select(group, F.col("idx").alias("i"))
    cols = member_idx.select(group, F.col("idx").alias("j"))
    return (rows.join(ld, "i").join(cols, [group, "j"], "left_semi")
            .select(group, "i", "j", "r"))


def coverage(member_idx: DataFrame, ld: DataFrame) -> DataFrame:
    """Per trait: member count p, stored entries among them, dense matrix bytes."""
    p = member_idx.groupBy("cpg").agg(F.count(F.lit(1)).alias("p"))
    stored = submatrix(member_idx, ld).groupBy("cpg").agg(F.count(F.lit(1)).alias("stored"))
    return (p.join(stored, "cpg", "left")
            .select("cpg", "p", F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
                    (F.lit(8) * F.col("p") * F.col("p")).cast("bigint").alias("dense_bytes")))


def symmetric_submatrix(member_idx: DataFrame, ld: DataFrame, group: str = "cpg") -> DataFrame:
    """Solver input: (group, a, b, r) for both orders of every stored nonzero entry."""
    sub = submatrix(member_idx, ld, group).filter(F.col("r") != 0)
    both = F.when(F.col("i") == F.col("j"), F.array(F.struct(F.col("i").alias("a"), F.col("j").alias("b"),
                                                             F.col("r"))))\
            .otherwise(F.array(F.struct(F.col("i").alias("a"), F.col("j").alias("b"), F.col("r")),
                               F.struct(F.col("j").alias("a"), F.col("i").alias("b"), F.col("r"))))
    return sub.select(group, F.inline(both))


def ld_status(member_idx: DataFrame, ld: DataFrame) -> DataFrame:
    """Per trait with members: NO_LD when none of its members has a stored diagonal entry."""
    diag = ld.filter(F.col("i") == F.col("j")).select(F.col("i").alias("idx")).distinct()
    has = member_idx.join(diag, "idx", "left_semi").select("cpg").distinct().withColumn("_ok", F.lit(True))
    return (member_idx.select("cpg").distinct().join(has, "cpg", "left")
            .select("cpg", F.when(F.col("_ok"), F.lit("OK")).otherwise(F.lit("NO_LD")).alias("status")))


def batch_indices(member_idx: DataFrame, batches: DataFrame) -> DataFrame:
    """Distinct panel indices per batch with the number of the batch's traits having each."""
    return (member_idx.join(batches.select("cpg", "batch"), "cpg")
            .groupBy("batch", "idx").agg(F.count_distinct("cpg").alias("traits")))
