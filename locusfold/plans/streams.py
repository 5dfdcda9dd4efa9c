"""Streaming queries over a folder of input tables.

The input table is read as a stream through a path pattern matching its
file (or folder), so every file present is one arrival; outputs and
checkpoints go to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from ..streaming import clean_stream, run_status
from .inputs import CLEAN_ROWS_CTE, LATEST_STATUS_CTE


def table_pattern(root: str, name: str) -> str:
    """A path pattern matching exactly the table ``<root>/<name>.parquet``.

    A streaming file source needs a folder or pattern, not a single file.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stream_clean_associations(spark: SparkSession, root: str) -> DataFrame:
    """Clean association rows read as a stream; equals the batch cleaning at the end."""
    out = work_path(spark, "stream_clean")
    return clean_stream.run_clean_stream(spark, table_pattern(root, "assoc_raw"), out)


STREAM_CLEAN_ASSOCIATIONS_SQL = "WITH " + CLEAN_ROWS_CTE + "\nSELECT cpg, snp, pos, chr, Z, pval FROM clean"


def live_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every trait from the worker log read as a stream."""
    out = work_path(spark, "live_status")
    return run_status.run_status_stream(spark, table_pattern(root, "run_log"), out)


LIVE_RUN_STATUS_SQL = "WITH " + LATEST_STATUS_CTE + """,
n AS (SELECT cpg, count(*) AS attempts FROM log_lines GROUP BY cpg)
SELECT l.cpg, l.ts, l.status, n.attempts FROM latest l JOIN n ON l.cpg = n.cpg"""
