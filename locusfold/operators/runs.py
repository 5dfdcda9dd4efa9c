"""Run bookkeeping: requested ids, chunks, status log and restarts.

The status log is appended by workers, so lines can arrive out of time
order and be repeated. The current status of a trait is its line with the
greatest timestamp (ties: greatest status text); exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import variants as V
from .ranking import global_rank


def trait_ids(requests: DataFrame) -> DataFrame:
    """Distinct stripped ids with the number of lines giving each."""
    return (requests.select(V.strip_ws("cpg").alias("cpg"))
            .filter(F.col("cpg") != "")
            .groupBy("cpg").agg(F.count(F.lit(1)).alias("lines")))


def requested_ids(requests: DataFrame) -> DataFrame:
    """Distinct stripped, non-blank requested ids."""
    return trait_ids(requests).select("cpg")


def assign_chunks(ids: DataFrame, chunks: int = 20) -> DataFrame:
    """Contiguous chunks of the sorted id list: size ceil(t / chunks), last ones may be empty."""
    total = ids.agg(F.count(F.lit(1))).scalar()
    ranked = global_rank(ids.select("cpg"), [F.col("cpg")])
    size = F.ceil(total / F.lit(chunks))
    return ranked.select("cpg", F.floor((F.col("rank") - 1) / size).cast("bigint").alias("chunk"))


def latest_status(run_log: DataFrame) -> DataFrame:
    """Per trait: ts, status of its latest line, and the number of distinct lines."""
    lines = run_log.select("ts", "cpg", "status").distinct()
    return (lines.groupBy("cpg")
            .agg(F.max(F.struct("ts", "status")).alias("_l"), F.count(F.lit(1)).alias("attempts"))
            .select("cpg", F.col("_l.ts").alias("ts"), F.col("_l.status").alias("status"), "attempts"))


def run_summary(run_log: DataFrame) -> DataFrame:
    """Traits per final status and their share of all traits."""
    latest = latest_status(run_log)
    per = latest.groupBy("status").agg(F.count(F.lit(1)).alias("traits"))
    total = latest.agg(F.count(F.lit(1))).scalar()
    return per.select("status", "traits", (F.col("traits") / total).alias("share"))


def failed_traits(run_log: DataFrame, top: int = 10) -> DataFrame:
    """The first ``top`` failing traits by id, with the count of all failing traits."""
    failing = latest_status(run_log).filter(F.col("status").startswith("FAILED"))
    total = failing.agg(F.count(F.lit(1))).scalar()
    first = failing.orderBy("cpg").limit(top)
    return first.select(F.row_number().over(Window.orderBy("cpg")).alias("rank"), "cpg", "status",
                        total.alias("total_failing"))


def completed_ids(run_log: DataFrame) -> DataFrame:
    """Ids whose latest line (any of those tied on the latest ts) is SUCCESS."""
    lines = run_log.select("ts", "cpg", "status").distinct()
    last = lines.groupBy("cpg").agg(F.max("ts").alias("_ts"))
    return (lines.join(last, "cpg").filter((F.col("ts") == F.col("_ts")) & (F.col("status") == "SUCCESS"))
            .select("cpg").distinct())


def pending_traits(requested: DataFrame, run_log: DataFrame) -> DataFrame:
    """Requested ids not yet completed successfully."""
    return requested.join(completed_ids(run_log), "cpg", "left_anti")


def retry_history(run_log: DataFrame) -> DataFrame:
    """Per trait: attempts, failures, first and last time, last status, still open."""
    lines = run_log.select("ts", "cpg", "status").distinct()
    return (lines.groupBy("cpg")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.sum(F.when(F.col("status").startswith("FAILED"), 1).otherwise(0)).cast("bigint")
                  .alias("failures"),
                 F.min("ts").alias("first_ts"),
                 F.max(F.struct("ts", "status")).alias("_l"))
            .select("cpg", "attempts", "failures", "first_ts", F.col("_l.ts").alias("last_ts"),
                    F.col("_l.status").alias("last_status"),
                    (F.col("_l.status") != "SUCCESS").alias("open")))


def result_status_mismatch(run_log: DataFrame, completed_files: DataFrame) -> DataFrame:
    """Ids with a logged success but no result file, or a result file but no success."""
    ok = (latest_status(run_log).filter(F.col("status") == "SUCCESS")
          .select("cpg", F.lit(True).alias("logged_success")))
    has = completed_files.select("cpg", F.lit(True).alias("has_file"))
    return (ok.join(has, "cpg", "full_outer")
            .select("cpg", F.coalesce("logged_success", F.lit(False)).alias("logged_success"),
                    F.coalesce("has_file", F.lit(False)).alias("has_file"))
            .filter(F.col("logged_success") != F.col("has_file")))


def unknown_requests(requested: DataFrame, assoc: DataFrame) -> DataFrame:
    """Requested ids with no association rows."""
    known = assoc.select("cpg").filter(F.col("cpg").isNotNull()).distinct()
    return requested.join(known, "cpg", "left_anti")
