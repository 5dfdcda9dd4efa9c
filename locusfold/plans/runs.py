"""Request, chunk, status-log and restart queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import results as R
from ..operators import runs as U
from .inputs import LATEST_STATUS_CTE, REQUESTED_CTE, Inputs


def trait_ids(spark: SparkSession, root: str) -> DataFrame:
    """Clean distinct requested ids with their line counts."""
    return U.trait_ids(Inputs(spark, root).requests)


TRAIT_IDS_SQL = r"""
WITH s AS (SELECT regexp_replace(cpg, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS cpg FROM trait_requests)
SELECT cpg, count(*) AS lines FROM s WHERE cpg <> '' GROUP BY cpg"""


def chunk_assign(spark: SparkSession, root: str) -> DataFrame:
    """The requested ids cut into 20 contiguous chunks."""
    return U.assign_chunks(Inputs(spark, root).requested_ids, chunks=20)


CHUNK_ASSIGN_SQL = "WITH " + REQUESTED_CTE + """,
t AS (SELECT count(*) AS t FROM requested)
SELECT cpg, CAST(floor((row_number() OVER (ORDER BY cpg) - 1) / ceil(t.t / 20)) AS BIGINT) AS chunk
FROM requested, t"""


def unknown_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requested ids with no association rows."""
    t = Inputs(spark, root)
    return U.unknown_requests(t.requested_ids, t.assoc)


UNKNOWN_REQUESTS_SQL = "WITH " + REQUESTED_CTE + """
SELECT cpg FROM requested WHERE cpg NOT IN (SELECT cpg FROM assoc_raw WHERE cpg IS NOT NULL)"""


def pending_traits(spark: SparkSession, root: str) -> DataFrame:
    """Requested ids still to run after a stop."""
    t = Inputs(spark, root)
    return U.pending_traits(t.requested_ids, t.run_log)


PENDING_TRAITS_SQL = "WITH " + REQUESTED_CTE + """,
last AS (SELECT cpg, max(ts) AS ts FROM run_log GROUP BY cpg),
done AS (SELECT DISTINCT r.cpg FROM run_log r JOIN last l ON r.cpg = l.cpg AND r.ts = l.ts
         WHERE r.status = 'SUCCESS')
SELECT cpg FROM requested WHERE cpg NOT IN (SELECT cpg FROM done)"""


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Traits per final status."""
    return U.run_summary(Inputs(spark, root).run_log)


RUN_SUMMARY_SQL = "WITH " + LATEST_STATUS_CTE + """
SELECT status, count(*) AS traits, count(*) / (SELECT count(*) FROM latest)::DOUBLE AS share
FROM latest GROUP BY status"""


def failed_traits(spark: SparkSession, root: str) -> DataFrame:
    """The first ten still-failing traits and the count of all of them."""
    return U.failed_traits(Inputs(spark, root).run_log, top=10)


FAILED_TRAITS_SQL = "WITH " + LATEST_STATUS_CTE + """,
f AS (SELECT * FROM latest WHERE starts_with(status, 'FAILED'))
SELECT CAST(row_number() OVER (ORDER BY cpg) AS INTEGER) AS rank, cpg, status,
       (SELECT count(*) FROM f) AS total_failing
FROM f ORDER BY cpg LIMIT 10"""


def retry_history(spark: SparkSession, root: str) -> DataFrame:
    """Per trait: attempts, failures and whether it is still open."""
    return U.retry_history(Inputs(spark, root).run_log)


RETRY_HISTORY_SQL = "WITH " + LATEST_STATUS_CTE + """,
agg AS (SELECT cpg, count(*) AS attempts, count(*) FILTER (WHERE starts_with(status, 'FAILED')) AS failures,
               min(ts) AS first_ts FROM log_lines GROUP BY cpg)
SELECT a.cpg, a.attempts, a.failures, a.first_ts, l.ts AS last_ts, l.status AS last_status,
       l.status <> 'SUCCESS' AS open
FROM agg a JOIN latest l ON a.cpg = l.cpg"""


def result_status_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Traits whose status log and result files disagree."""
    t = Inputs(spark, root)
    return U.result_status_mismatch(t.run_log, R.completed_from_files(t.result_files))


RESULT_STATUS_MISMATCH_SQL = "WITH " + LATEST_STATUS_CTE + r""",
ok AS (SELECT cpg FROM latest WHERE status = 'SUCCESS'),
hf AS (SELECT DISTINCT left(file_name, length(file_name) - 10) AS cpg FROM finemap_files
       WHERE ends_with(file_name, '_susie.csv'))
SELECT coalesce(ok.cpg, hf.cpg) AS cpg, ok.cpg IS NOT NULL AS logged_success, hf.cpg IS NOT NULL AS has_file
FROM ok FULL OUTER JOIN hf ON ok.cpg = hf.cpg
WHERE ok.cpg IS NULL OR hf.cpg IS NULL"""
