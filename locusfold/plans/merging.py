"""Result-file validation, merge and credible-set queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import results as R
from ..session import work_path
from .inputs import MATCHED_CTE, Inputs
from .jobs import merge_job

_FILES = r"""
files AS (
  SELECT file_name, count(*) AS rows, count(DISTINCT cpg) AS ids, min(cpg) AS one_id,
         ends_with(file_name, '_susie.csv') AS matches,
         CASE WHEN ends_with(file_name, '_susie.csv') THEN left(file_name, length(file_name) - 10) END AS name_id
  FROM finemap_files GROUP BY file_name),
checked AS (
  SELECT *, CASE WHEN NOT matches THEN 'SKIPPED' WHEN ids > 1 THEN 'MULTIPLE_IDS'
                 WHEN ids = 1 AND one_id <> name_id THEN 'ID_MISMATCH' ELSE 'OK' END AS problem
  FROM files)"""

_NAMED = "named AS (SELECT * FROM finemap_files WHERE ends_with(file_name, '_susie.csv') AND cpg IS NOT NULL)"


def result_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Per result file: whether it passes the merge checks, and why not."""
    return R.result_file_check(Inputs(spark, root).result_files)


RESULT_FILE_CHECK_SQL = "WITH " + _FILES + "\nSELECT file_name, matches, name_id, rows, ids, problem FROM checked"


def merge_results(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all valid result files, stacked, as the merging job writes them."""
    out = work_path(spark, "merged")
    merge_job(Inputs(spark, root).result_files, out)
    return spark.read.parquet(out)


MERGE_RESULTS_SQL = "WITH " + _FILES + """
SELECT f.* FROM finemap_files f WHERE f.file_name IN (SELECT file_name FROM checked WHERE problem = 'OK')"""


def merge_report(spark: SparkSession, root: str) -> DataFrame:
    """Files seen, counted, rejected and merged, and rows merged."""
    return R.merge_report(Inputs(spark, root).result_files)


MERGE_REPORT_SQL = "WITH " + _FILES + """
SELECT count(*) AS files_seen, count(*) FILTER (WHERE matches) AS files_counted,
       count(*) FILTER (WHERE matches AND problem <> 'OK') AS files_rejected,
       count(*) FILTER (WHERE problem = 'OK') AS files_merged,
       CAST(coalesce(sum(rows) FILTER (WHERE problem = 'OK'), 0) AS BIGINT) AS rows_merged
FROM checked"""


def trait_colocalisation(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of fine-mapped traits with common variants and the probability that they share a causal one."""
    return R.colocalisation(Inputs(spark, root).result_files)


TRAIT_COLOCALISATION_SQL = "WITH " + _FILES + """,
best AS (
  SELECT c.name_id AS cpg, f.idx, max(CASE WHEN f.pip IS NULL OR isnan(f.pip) THEN 0 ELSE f.pip END) AS pip
  FROM finemap_files f JOIN checked c ON f.file_name = c.file_name AND c.problem = 'OK' GROUP BY c.name_id, f.idx)
SELECT a.cpg AS cpg_a, b.cpg AS cpg_b, count(*) AS shared, sum(a.pip * b.pip) AS clpp,
       arg_min(a.idx, (-a.pip * b.pip, a.idx)) AS top_idx
FROM best a JOIN best b ON a.idx = b.idx AND a.cpg < b.cpg GROUP BY a.cpg, b.cpg"""


def completed_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Traits that already have a result file, by file name."""
    return R.completed_from_files(Inputs(spark, root).result_files)


COMPLETED_FROM_FILES_SQL = r"""
SELECT DISTINCT left(file_name, length(file_name) - 10) AS cpg FROM finemap_files
WHERE ends_with(file_name, '_susie.csv')"""


def credible_set_members(spark: SparkSession, root: str) -> DataFrame:
    """One row per trait, credible set and variant."""
    return R.credible_set_members(Inputs(spark, root).result_files)


CREDIBLE_SET_MEMBERS_SQL = "WITH " + _NAMED + """
SELECT cpg, unnest(string_split(cs_id, ';')) AS cs, idx, snp, pip FROM named WHERE cs_id IS NOT NULL"""


def credible_set_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per trait and credible set: variants, summed pip and top variant."""
    return R.credible_set_sizes(Inputs(spark, root).result_files)


CREDIBLE_SET_SIZES_SQL = "WITH " + _NAMED + """,
m AS (SELECT cpg, unnest(string_split(cs_id, ';')) AS cs, idx, pip FROM named WHERE cs_id IS NOT NULL)
SELECT cpg, cs, count(DISTINCT idx) AS variants, sum(pip) AS pip_sum,
       arg_min(idx, (-pip, idx)) AS top_idx
FROM m GROUP BY cpg, cs"""


def shared_cs_variants(spark: SparkSession, root: str) -> DataFrame:
    """Variants in credible sets of two or more traits."""
    return R.shared_cs_variants(Inputs(spark, root).result_files)


SHARED_CS_VARIANTS_SQL = "WITH " + _NAMED + """
SELECT idx, min(snp) AS snp, count(DISTINCT cpg) AS traits, max(pip) AS max_pip
FROM named WHERE cs_id IS NOT NULL GROUP BY idx HAVING count(DISTINCT cpg) >= 2"""


def top_pip_per_trait(spark: SparkSession, root: str) -> DataFrame:
    """Most probable causal variant of every fine-mapped trait."""
    return R.top_pip_per_trait(Inputs(spark, root).result_files)


TOP_PIP_PER_TRAIT_SQL = "WITH " + _NAMED + """,
r AS (SELECT *, row_number() OVER (PARTITION BY cpg ORDER BY pip DESC, idx, snp) AS rn,
             sum(pip) OVER (PARTITION BY cpg) AS pip_sum
      FROM named WHERE pip IS NOT NULL)
SELECT cpg, idx, snp, pip AS top_pip, pip_sum, cs_id IS NOT NULL AS in_cs FROM r WHERE rn = 1"""


def trait_modules(spark: SparkSession, root: str) -> DataFrame:
    """Fine-mapped traits grouped into modules by shared credible-set variants."""
    return R.trait_modules(Inputs(spark, root).result_files)


TRAIT_MODULES_SQL = "WITH RECURSIVE " + _FILES + """,
r AS (SELECT DISTINCT c.name_id AS cpg, f.idx FROM finemap_files f JOIN checked c ON f.file_name = c.file_name
      WHERE c.problem = 'OK' AND f.cs_id <> ''),
reach AS (SELECT cpg, cpg AS other FROM r
          UNION SELECT reach.cpg, b.cpg FROM reach JOIN r a ON a.cpg = reach.other JOIN r b ON b.idx = a.idx),
m AS (SELECT cpg, min(other) AS module FROM reach GROUP BY cpg),
s AS (SELECT m.module, count(DISTINCT m.cpg) AS traits, count(DISTINCT r.idx) AS variants FROM m JOIN r ON m.cpg = r.cpg GROUP BY m.module)
SELECT m.cpg, m.module, s.traits, s.variants FROM m JOIN s ON m.module = s.module"""


def stale_results(spark: SparkSession, root: str) -> DataFrame:
    """Traits whose associations have changed since their earlier result."""
    t = Inputs(spark, root)
    return R.stale_results(t.result_files, t.matched)


STALE_RESULTS_SQL = "WITH " + MATCHED_CTE + ", " + _FILES + """,
e AS (SELECT c.name_id AS cpg, f.idx, list_sort(list(DISTINCT {'b': f.beta_a1, 's': f.se, 'n': f.samplesize, 'f': f.flipped})) AS v
      FROM finemap_files f JOIN checked c ON f.file_name = c.file_name WHERE c.problem = 'OK' GROUP BY c.name_id, f.idx),
n AS (SELECT cpg, idx, list_sort(list(DISTINCT {'b': beta_a1, 's': se, 'n': samplesize, 'f': flipped})) AS v
      FROM matched WHERE cpg IN (SELECT cpg FROM e) GROUP BY cpg, idx),
j AS (SELECT coalesce(e.cpg, n.cpg) AS cpg, e.v AS old, n.v AS new FROM e FULL JOIN n ON e.cpg = n.cpg AND e.idx = n.idx),
c AS (SELECT cpg, count(*) FILTER (WHERE old = new) AS same, count(*) FILTER (WHERE old <> new) AS changed,
             count(*) FILTER (WHERE new IS NULL) AS gone, count(*) FILTER (WHERE old IS NULL) AS added FROM j GROUP BY cpg)
SELECT *, changed + gone + added > 0 AS stale FROM c"""
