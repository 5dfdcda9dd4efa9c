"""Correlation-matrix queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ld as M
from ..operators import locus as L
from ..session import work_path
from .inputs import MATCHED_CTE, Inputs
from .jobs import ld_tiles_job


def ld_symmetrised(spark: SparkSession, root: str) -> DataFrame:
    """The full symmetric form of the stored upper-triangle matrix."""
    return M.symmetrise(Inputs(spark, root).ld, storage="upper")


LD_SYMMETRISED_SQL = r"""
SELECT i, j, r FROM ld_pairs
UNION ALL SELECT j AS i, i AS j, r FROM ld_pairs WHERE i <> j"""

_MEMBERS = """,
mem AS (SELECT DISTINCT cpg, idx FROM matched),
sub AS (
  SELECT a.cpg, l.i, l.j, l.r FROM ld_pairs l
  JOIN mem a ON a.idx = l.i JOIN mem b ON b.idx = l.j AND b.cpg = a.cpg)"""


def ld_submatrix(spark: SparkSession, root: str) -> DataFrame:
    """Stored entries among each trait's matched panel variants."""
    t = Inputs(spark, root)
    return M.submatrix(M.members(t.matched), t.ld)


LD_SUBMATRIX_SQL = "WITH " + MATCHED_CTE + _MEMBERS + "\nSELECT cpg, i, j, r FROM sub"


def ld_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per trait: members, stored entries among them and dense matrix size."""
    t = Inputs(spark, root)
    return M.coverage(M.members(t.matched), t.ld)


LD_COVERAGE_SQL = "WITH " + MATCHED_CTE + _MEMBERS + """,
p AS (SELECT cpg, count(*) AS p FROM mem GROUP BY cpg),
s AS (SELECT cpg, count(*) AS stored FROM sub GROUP BY cpg)
SELECT p.cpg, p.p, coalesce(s.stored, 0) AS stored, CAST(8 * p.p * p.p AS BIGINT) AS dense_bytes
FROM p LEFT JOIN s ON p.cpg = s.cpg"""


def ld_for_loci(spark: SparkSession, root: str) -> DataFrame:
    """Symmetric correlation sub-matrix of every trait's matched variants."""
    t = Inputs(spark, root)
    return M.symmetric_submatrix(M.members(t.matched), t.ld)


LD_FOR_LOCI_SQL = "WITH " + MATCHED_CTE + _MEMBERS + """
SELECT cpg, i AS a, j AS b, r FROM sub WHERE r <> 0
UNION ALL SELECT cpg, j AS a, i AS b, r FROM sub WHERE r <> 0 AND i <> j"""


def batch_indices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct panel indices per batch of 25 neighbouring traits."""
    t = Inputs(spark, root)
    return M.batch_indices(M.members(t.matched), L.genomic_batches(t.lead, 25))


BATCH_INDICES_SQL = "WITH " + MATCHED_CTE + """,
mem AS (SELECT DISTINCT cpg, idx FROM matched),
bat AS (SELECT cpg, CAST(floor((row_number() OVER (ORDER BY chr, pos, cpg) - 1) / 25) AS BIGINT) AS batch FROM lead)
SELECT b.batch, m.idx, count(DISTINCT m.cpg) AS traits
FROM mem m JOIN bat b ON m.cpg = b.cpg GROUP BY b.batch, m.idx"""


def ld_status(spark: SparkSession, root: str) -> DataFrame:
    """Per trait with matched variants: OK, or NO_LD when none of them has a stored diagonal."""
    t = Inputs(spark, root)
    return M.ld_status(M.members(t.matched), t.ld)


LD_STATUS_SQL = "WITH " + MATCHED_CTE + """,
mem AS (SELECT DISTINCT cpg, idx FROM matched),
ok AS (SELECT DISTINCT m.cpg FROM mem m JOIN ld_pairs l ON l.i = m.idx AND l.j = m.idx)
SELECT DISTINCT m.cpg, CASE WHEN ok.cpg IS NULL THEN 'NO_LD' ELSE 'OK' END AS status
FROM mem m LEFT JOIN ok ON m.cpg = ok.cpg"""


def ld_tiles(spark: SparkSession, root: str) -> DataFrame:
    """The panel's correlation matrix as square tiles, written once so that loci read a few of them."""
    return ld_tiles_job(spark, Inputs(spark, root).path("ld_pairs"), work_path(spark, "ld-tiles"))
