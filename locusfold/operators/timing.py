"""Summaries of per-trait stage timings from a profiled run.

Stored ``TOTAL`` rows are ignored: a trait's total is the sum of its stages,
so traits that stopped early are still summarised consistently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTAL = "TOTAL"


def _stage_seconds(timings: DataFrame) -> DataFrame:
    return (timings.filter(F.col("stage") != TOTAL)
            .groupBy("cpg", "stage").agg(F.sum("seconds").alias("seconds")))


def timing_by_trait(timings: DataFrame) -> DataFrame:
    """(cpg, stage, seconds, pct of the trait's total), plus one TOTAL row per trait."""
    st = _stage_seconds(timings)
    tot = st.groupBy("cpg").agg(F.sum("seconds").alias("_total"))
    rows = st.unionByName(tot.select("cpg", F.lit(TOTAL).alias("stage"), F.col("_total").alias("seconds")))
    return (rows.join(tot, "cpg")
            .select("cpg", "stage", "seconds",
                    F.when(F.col("_total") != 0, 100 * F.col("seconds") / F.col("_total")).alias("pct")))


def timing_summary(timings: DataFrame) -> DataFrame:
    """Per stage: summed seconds over all rows / number of profiled traits, and share."""
    n = timings.agg(F.count_distinct("cpg")).scalar()
    per = (timings.filter(F.col("stage") != TOTAL).groupBy("stage").agg(F.sum("seconds").alias("_s"))
           .select("stage", (F.col("_s") / n).alias("avg_seconds")))
    tot = per.agg(F.sum("avg_seconds").alias("_t"))
    rows = per.unionByName(tot.select(F.lit(TOTAL).alias("stage"), F.col("_t").alias("avg_seconds")))
    t = tot.select("_t").scalar()
    return rows.select("stage", "avg_seconds",
                       F.when(t != 0, 100 * F.col("avg_seconds") / t).alias("pct"))


def slowest_traits(timings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` traits by total stage time, with their slowest stage."""
    st = _stage_seconds(timings)
    per = (st.groupBy("cpg")
           .agg(F.sum("seconds").alias("total"),
                F.min(F.struct((-F.col("seconds")).alias("ns"), F.col("stage"))).alias("_slow"),
                F.count(F.lit(1)).alias("stages"))
           .select("cpg", "total", F.col("_slow.stage").alias("slowest_stage"), "stages"))
    first = per.orderBy(F.col("total").desc(), F.col("cpg")).limit(top)
    return first.select(F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("cpg"))).alias("rank"),
                        "cpg", "total", "slowest_stage", "stages")
