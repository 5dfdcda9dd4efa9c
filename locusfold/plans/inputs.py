"""Access to a folder of input tables and the derived tables shared by jobs.

A folder holds one Parquet table per input: ``assoc_raw``,
``panel_variants``, ``ld_pairs``, ``trait_requests``, ``run_log``,
``stage_timings`` and ``finemap_files`` (each ``<name>.parquet``). Derived
tables (cleaned rows, leads, windows, matched loci) are lazy plans built
once per ``Inputs`` object and shared by the jobs that need them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import variants as V
from ..operators import clean as C
from ..operators import harmonise as H
from ..operators import locus as L
from ..session import checkpoint_root
from ..sources import tables as S


class Inputs:
    """Lazy views of the tables under ``root`` and of the main derived tables.

    ``clean_path`` and ``profile_path`` name a cleaned table and a trait
    profile written earlier (by ``jobs.clean_job``); when given, the derived
    tables start from them instead of from the raw association rows. ``traits``
    (a ``cpg`` column) limits the association rows to its ids.
    """

    def __init__(self, spark: SparkSession, root: str, clean_path: str | None = None,
                 profile_path: str | None = None, traits: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clean_path = clean_path
        self.profile_path = profile_path
        self.traits = traits

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    # -- input tables -----------------------------------------------------
    @property
    def assoc(self) -> DataFrame:
        rows = S.read_associations(self.spark, self.path("assoc_raw"))
        return rows if self.traits is None else rows.join(self.traits, "cpg", "left_semi")

    @property
    def assoc_full(self) -> DataFrame:
        return S.read_associations(self.spark, self.path("assoc_raw"), keep_unused=True)

    @property
    def panel(self) -> DataFrame:
        return S.read_panel(self.spark, self.path("panel_variants"))

    @property
    def ld(self) -> DataFrame:
        return S.read_ld(self.spark, self.path("ld_pairs"))

    @property
    def requests(self) -> DataFrame:
        return S.read_trait_requests(self.spark, self.path("trait_requests"))

    @property
    def run_log(self) -> DataFrame:
        return S.read_run_log(self.spark, self.path("run_log"))

    @property
    def timings(self) -> DataFrame:
        return S.read_stage_timings(self.spark, self.path("stage_timings"))

    @property
    def result_files(self) -> DataFrame:
        return S.read_result_files(self.spark, self.path("finemap_files"))

    @property
    def locus_scores(self) -> DataFrame:
        return S.read_locus_scores(self.spark, self.path("locus_scores"))

    @property
    def locus_ld(self) -> DataFrame:
        return S.read_ld(self.spark, self.path("locus_ld"))

    # -- derived tables ---------------------------------------------------
    @property
    def requested_ids(self) -> DataFrame:
        """Requested ids stripped of surrounding white space, blanks dropped, distinct."""
        return (self.requests.select(V.strip_ws("cpg").alias("cpg"))
                .filter(F.col("cpg") != "").distinct())

    @cached_property
    def clean(self) -> DataFrame:
        if self.clean_path:
            return self.spark.read.parquet(self.clean_path).select(*schemas.CLEAN_COLUMNS)
        return C.clean_associations(self.assoc)

    @cached_property
    def significance(self) -> DataFrame:
        """Per trait id: significant (any raw row below the genome-wide threshold)."""
        if self.profile_path:
            return self.spark.read.parquet(self.profile_path).select("cpg", "significant")
        return self.facts.select("cpg", "significant")

    @cached_property
    def facts(self) -> DataFrame:
        """Per trait id: significant and its least usable p-value, saved once under the checkpoint folder."""
        checkpoint_root(self.spark)
        return C.trait_facts(self.assoc).checkpoint()

    @cached_property
    def lead(self) -> DataFrame:
        """The lead of every significant trait, one row each, saved once as ``facts`` are."""
        if self.clean_path:
            return L.lead_snp(self.clean)
        return L.lead_snp(C.candidate_rows(self.assoc), self.facts.filter("significant")).checkpoint()

    @cached_property
    def window(self) -> DataFrame:
        # Only significant traits have a lead, so their rows need no other check.
        return L.locus_window(self.clean if self.clean_path else C.candidate_rows(self.assoc), self.lead)

    @cached_property
    def matched(self) -> DataFrame:
        return H.harmonise(self.window, self.panel)

    @cached_property
    def matched_checkpoint(self) -> DataFrame:
        """The matched rows computed once and saved under the checkpoint folder.

        Later plans (the fit, the join back of results) read the saved rows
        instead of recomputing cleaning, windows and matching; a lost
        executor recomputes from this point only.
        """
        checkpoint_root(self.spark)
        return self.matched.checkpoint(eager=True)


# Reference SQL (DuckDB dialect) of the shared derived tables, as a chain of
# common table expressions over the input tables registered under their
# names. Query checks append their own final SELECT. The match is written
# in its textbook three-step form (forward join, anti-join, swapped join),
# independent of the single-join form the engine runs.
CLEAN_ROWS_CTE = r"""
sig_ids AS (
  SELECT DISTINCT cpg FROM assoc_raw WHERE cpg IS NOT NULL AND pval < 5e-8
),
parsed AS (
  SELECT a.cpg, a.snp, a.beta_a1, a.se, a.pval, a.samplesize, a.allele1, a.allele2, a.AF,
         regexp_matches(a.snp, '^[^:]*:[0-9]+:[^:]*$') AS valid,
         TRY_CAST(split_part(a.snp, ':', 2) AS BIGINT) AS p_pos,
         replace(split_part(a.snp, ':', 1), 'chr', '') AS p_chr
  FROM assoc_raw a WHERE a.cpg IN (SELECT cpg FROM sig_ids)
),
clean AS (
  SELECT cpg, snp, beta_a1, se, pval, samplesize, allele1, allele2, AF, true AS significant,
         p_pos AS pos,
         CASE p_chr WHEN '23' THEN 'X' WHEN '24' THEN 'Y' WHEN '25' THEN 'MT' ELSE p_chr END AS chr,
         CASE WHEN se = 0 THEN
              CASE WHEN isnan(beta_a1) THEN 'NaN'::DOUBLE
                   WHEN beta_a1 > 0 THEN 'Infinity'::DOUBLE
                   WHEN beta_a1 < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END
              ELSE beta_a1 / se END AS Z
  FROM parsed
  WHERE valid AND p_pos IS NOT NULL
    AND NOT (starts_with(snp, 'chr6') AND p_pos BETWEEN 25000000 AND 36000000)
    AND ends_with(snp, ':SNP')
)"""

LEAD_CTE = CLEAN_ROWS_CTE + r""",
lead AS (
  SELECT cpg, snp, chr, pos, pval, Z FROM (
    SELECT *, row_number() OVER (PARTITION BY cpg ORDER BY pval, pos, snp, beta_a1, se) AS rn
    FROM clean WHERE pval IS NOT NULL AND NOT isnan(pval)) t
  WHERE rn = 1
)"""

WINDOW_CTE = LEAD_CTE + r""",
win AS (
  SELECT c.* FROM clean c JOIN lead l
    ON c.cpg = l.cpg AND c.chr = l.chr AND c.pos BETWEEN l.pos - 1500000 AND l.pos + 1500000
)"""

MATCHED_CTE = WINDOW_CTE + r""",
fwd AS (
  SELECT w.*, p.idx, false AS flipped FROM win w JOIN panel_variants p
    ON p.contig = w.chr AND p.pos = w.pos AND p.ref = w.allele2 AND p.alt = w.allele1
),
unm AS (
  SELECT w.* FROM win w WHERE NOT EXISTS (
    SELECT 1 FROM panel_variants p
    WHERE p.contig = w.chr AND p.pos = w.pos AND p.ref = w.allele2 AND p.alt = w.allele1)
),
flp AS (
  SELECT u.cpg, u.snp, u.beta_a1, u.se, u.pval, u.samplesize, u.allele2 AS allele1,
         u.allele1 AS allele2, 1e0 - u.AF AS AF, u.significant, u.pos, u.chr, -u.Z AS Z,
         p.idx, true AS flipped
  FROM unm u JOIN panel_variants p
    ON p.contig = u.chr AND p.pos = u.pos AND p.ref = u.allele1 AND p.alt = u.allele2
),
matched AS (SELECT * FROM fwd UNION ALL SELECT * FROM flp)"""

REQUESTED_CTE = r"""
requested AS (
  SELECT DISTINCT regexp_replace(cpg, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS cpg FROM trait_requests
  WHERE regexp_replace(cpg, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') <> ''
)"""

LATEST_STATUS_CTE = r"""
log_lines AS (SELECT DISTINCT ts, cpg, status FROM run_log),
latest AS (
  SELECT cpg, ts, status FROM (
    SELECT *, row_number() OVER (PARTITION BY cpg ORDER BY ts DESC, status DESC) AS rn FROM log_lines) t
  WHERE rn = 1
)"""
