"""Allele-harmonisation queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import harmonise as H
from ..session import work_path
from .inputs import CLEAN_ROWS_CTE, MATCHED_CTE, REQUESTED_CTE, WINDOW_CTE, Inputs
from .jobs import prepare_loci_job, read_loci

_HARMONISED = ("cpg, snp, beta_a1, se, pval, samplesize, allele1, allele2, AF, significant, pos, chr, Z, "
               "idx, flipped")
_CLEANED = "cpg, snp, beta_a1, se, pval, samplesize, allele1, allele2, AF, significant, pos, chr, Z"


def match_forward(spark: SparkSession, root: str) -> DataFrame:
    """Window rows matching the panel in the same allele order."""
    t = Inputs(spark, root)
    return H.forward_matches(t.window, t.panel)


MATCH_FORWARD_SQL = "WITH " + MATCHED_CTE + f"\nSELECT {_HARMONISED} FROM fwd"


def match_unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Window rows without a forward match."""
    t = Inputs(spark, root)
    return H.unmatched_rows(t.window, t.panel)


MATCH_UNMATCHED_SQL = "WITH " + MATCHED_CTE + f"\nSELECT {_CLEANED} FROM unm"


def match_flipped(spark: SparkSession, root: str) -> DataFrame:
    """Window rows matching only with alleles swapped, flipped."""
    t = Inputs(spark, root)
    return H.flipped_matches(t.window, t.panel)


MATCH_FLIPPED_SQL = "WITH " + MATCHED_CTE + f"\nSELECT {_HARMONISED} FROM flp"


def prepare_loci(spark: SparkSession, root: str) -> DataFrame:
    """The harmonised locus table (forward or else flipped matches), as its job writes it beside the trait reports."""
    return read_loci(spark, prepare_loci_job(Inputs(spark, root), work_path(spark, "loci"))["loci"])


PREPARE_LOCI_SQL = "WITH " + MATCHED_CTE + f"\nSELECT {_HARMONISED} FROM matched"


def match_report(spark: SparkSession, root: str) -> DataFrame:
    """Per trait: forward, flipped and unmatched window rows."""
    t = Inputs(spark, root)
    return H.match_report(t.window, t.panel)


MATCH_REPORT_SQL = "WITH " + WINDOW_CTE + r""",
wk AS (
  SELECT w.cpg,
    (SELECT count(*) FROM panel_variants p WHERE p.contig = w.chr AND p.pos = w.pos
        AND p.ref = w.allele2 AND p.alt = w.allele1) AS nf,
    (SELECT count(*) FROM panel_variants p WHERE p.contig = w.chr AND p.pos = w.pos
        AND p.ref = w.allele1 AND p.alt = w.allele2) AS nb
  FROM win w)
SELECT cpg, count(*) AS window_rows,
       count(*) FILTER (WHERE nf > 0) AS forward,
       count(*) FILTER (WHERE nf = 0 AND nb > 0) AS flipped,
       count(*) FILTER (WHERE nf = 0 AND nb = 0) AS unmatched,
       CAST(sum(CASE WHEN nf > 0 THEN nf ELSE nb END) AS BIGINT) AS matched_rows
FROM wk GROUP BY cpg"""


def match_rate_by_chr(spark: SparkSession, root: str) -> DataFrame:
    """Per chromosome: distinct cleaned variants matched forward, flipped or not."""
    t = Inputs(spark, root)
    return H.match_rate_by_chr(t.clean, t.panel)


MATCH_RATE_BY_CHR_SQL = "WITH " + CLEAN_ROWS_CTE + r""",
k AS (SELECT DISTINCT chr, pos, allele1, allele2 FROM clean),
c AS (
  SELECT k.chr,
    EXISTS (SELECT 1 FROM panel_variants p WHERE p.contig = k.chr AND p.pos = k.pos
            AND p.ref = k.allele2 AND p.alt = k.allele1) AS f,
    EXISTS (SELECT 1 FROM panel_variants p WHERE p.contig = k.chr AND p.pos = k.pos
            AND p.ref = k.allele1 AND p.alt = k.allele2) AS b
  FROM k)
SELECT chr, count(*) AS variants, count(*) FILTER (WHERE f) AS forward,
       count(*) FILTER (WHERE NOT f AND b) AS flipped, count(*) FILTER (WHERE NOT f AND NOT b) AS unmatched
FROM c GROUP BY chr"""


def allele_mismatch_sites(spark: SparkSession, root: str) -> DataFrame:
    """Study variants at panel positions whose alleles match in neither order."""
    t = Inputs(spark, root)
    return H.allele_mismatch_sites(t.clean, t.panel)


ALLELE_MISMATCH_SITES_SQL = "WITH " + CLEAN_ROWS_CTE + r""",
k AS (SELECT DISTINCT chr, pos, allele1, allele2 FROM clean),
j AS (
  SELECT k.chr, k.pos, k.allele1, k.allele2, p.ref, p.alt,
         translate(upper(k.allele1), 'ACGT', 'TGCA') AS c1, translate(upper(k.allele2), 'ACGT', 'TGCA') AS c2
  FROM k JOIN panel_variants p ON p.contig = k.chr AND p.pos = k.pos)
SELECT chr, pos, allele1, allele2, count(*) AS panel_alleles,
       bool_or((ref = c2 AND alt = c1) OR (ref = c1 AND alt = c2)) AS complement
FROM j GROUP BY chr, pos, allele1, allele2
HAVING NOT bool_or((ref = allele2 AND alt = allele1) OR (ref = allele1 AND alt = allele2))"""


def panel_subset(spark: SparkSession, root: str) -> DataFrame:
    """Panel variants reached by some trait's window."""
    t = Inputs(spark, root)
    return H.panel_subset(t.matched, t.panel)


PANEL_SUBSET_SQL = "WITH " + MATCHED_CTE + """
SELECT p.idx, p.contig, p.pos, p.ref, p.alt, count(DISTINCT m.cpg) AS traits
FROM panel_variants p JOIN matched m ON m.idx = p.idx
GROUP BY p.idx, p.contig, p.pos, p.ref, p.alt"""


def panel_both_orders(spark: SparkSession, root: str) -> DataFrame:
    """Panel sites listed with both allele orders."""
    return H.panel_both_orders(Inputs(spark, root).panel)


PANEL_BOTH_ORDERS_SQL = r"""
SELECT a.contig, a.pos, a.idx AS idx_a, b.idx AS idx_b, a.ref AS ref_a, a.alt AS alt_a
FROM panel_variants a JOIN panel_variants b
  ON a.contig = b.contig AND a.pos = b.pos AND a.ref = b.alt AND a.alt = b.ref AND a.idx < b.idx"""


def trait_n(spark: SparkSession, root: str) -> DataFrame:
    """Per trait sample size for the fine-mapping model."""
    return H.trait_n(Inputs(spark, root).matched)


TRAIT_N_SQL = "WITH " + MATCHED_CTE + """
SELECT cpg, CAST(round_even(median(samplesize), 0) AS BIGINT) AS n, count(*) AS rows
FROM matched GROUP BY cpg"""


def duplicate_idx(spark: SparkSession, root: str) -> DataFrame:
    """Traits where two matched rows reach one panel variant."""
    return H.duplicate_idx(Inputs(spark, root).matched)


DUPLICATE_IDX_SQL = "WITH " + MATCHED_CTE + """
SELECT cpg, idx, count(*) AS rows, count(*) FILTER (WHERE flipped) AS flipped_rows
FROM matched GROUP BY cpg, idx HAVING count(*) >= 2"""


def prep_status(spark: SparkSession, root: str) -> DataFrame:
    """Per requested trait: ready for fine-mapping, or why not."""
    t = Inputs(spark, root)
    return H.prep_status(t.requested_ids, t.significance, t.lead, t.matched)


PREP_STATUS_SQL = "WITH " + MATCHED_CTE + "," + REQUESTED_CTE + r""",
known AS (SELECT cpg, coalesce(bool_or(pval < 5e-8), false) AS sig FROM assoc_raw WHERE cpg IS NOT NULL GROUP BY cpg),
dups AS (SELECT DISTINCT cpg FROM (SELECT cpg, idx FROM matched GROUP BY cpg, idx HAVING count(*) > 1) d)
SELECT r.cpg,
  CASE WHEN k.cpg IS NULL THEN 'NO_DATA'
       WHEN NOT k.sig THEN 'NOT_SIGNIFICANT'
       WHEN r.cpg NOT IN (SELECT cpg FROM lead) THEN 'NO_WINDOW'
       WHEN r.cpg NOT IN (SELECT cpg FROM matched) THEN 'NO_MATCH'
       WHEN r.cpg IN (SELECT cpg FROM dups) THEN 'DUPLICATE_IDX'
       ELSE 'READY' END AS status
FROM requested r LEFT JOIN known k ON r.cpg = k.cpg"""
