"""Profiling-timing queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import timing as T
from .inputs import Inputs


def timing_by_trait(spark: SparkSession, root: str) -> DataFrame:
    """Seconds per stage and share of the trait's total."""
    return T.timing_by_trait(Inputs(spark, root).timings)


TIMING_BY_TRAIT_SQL = r"""
WITH st AS (SELECT cpg, stage, sum(seconds) AS seconds FROM stage_timings WHERE stage <> 'TOTAL' GROUP BY cpg, stage),
tot AS (SELECT cpg, sum(seconds) AS total FROM st GROUP BY cpg),
rows_ AS (SELECT * FROM st UNION ALL SELECT cpg, 'TOTAL' AS stage, total AS seconds FROM tot)
SELECT r.cpg, r.stage, r.seconds, CASE WHEN t.total <> 0 THEN 100 * r.seconds / t.total END AS pct
FROM rows_ r JOIN tot t ON r.cpg = t.cpg"""


def timing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Average seconds per stage over all profiled traits."""
    return T.timing_summary(Inputs(spark, root).timings)


TIMING_SUMMARY_SQL = r"""
WITH n AS (SELECT count(DISTINCT cpg) AS n FROM stage_timings),
per AS (SELECT stage, sum(seconds) / (SELECT n FROM n) AS avg_seconds FROM stage_timings
        WHERE stage <> 'TOTAL' GROUP BY stage),
tot AS (SELECT sum(avg_seconds) AS t FROM per),
rows_ AS (SELECT * FROM per UNION ALL SELECT 'TOTAL', t FROM tot)
SELECT stage, avg_seconds, CASE WHEN (SELECT t FROM tot) <> 0 THEN 100 * avg_seconds / (SELECT t FROM tot) END AS pct
FROM rows_"""


def slowest_traits(spark: SparkSession, root: str) -> DataFrame:
    """The ten traits with the largest total stage time."""
    return T.slowest_traits(Inputs(spark, root).timings, top=10)


SLOWEST_TRAITS_SQL = r"""
WITH st AS (SELECT cpg, stage, sum(seconds) AS seconds FROM stage_timings WHERE stage <> 'TOTAL' GROUP BY cpg, stage),
per AS (SELECT cpg, sum(seconds) AS total, arg_min(stage, (-seconds, stage)) AS slowest_stage, count(*) AS stages
        FROM st GROUP BY cpg)
SELECT CAST(row_number() OVER (ORDER BY total DESC, cpg) AS INTEGER) AS rank, cpg, total, slowest_stage, stages
FROM per ORDER BY total DESC, cpg LIMIT 10"""
