"""Live trait status from the worker log, read as a stream.

The stream appends each arriving line to an exactly-once file sink and keeps no
state, so its work per trigger is that of the new lines alone and a restart
neither loses nor repeats any. The current status is an aggregate over the sink:
exact repeats count once, and a late line never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators.runs import latest_status


def start_status_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the status stream over log files under ``source``; returns the StreamingQuery."""
    reader = spark.readStream.schema(schemas.RUN_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_status(spark: SparkSession, sink: str) -> DataFrame:
    """Per trait: its latest line's ts and status, and its distinct lines, of all that the stream has committed."""
    return latest_status(spark.read.schema(schemas.RUN_LOG).parquet(sink))


def run_status_stream(spark: SparkSession, source: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every log file now under ``source`` and return the current status table."""
    q = start_status_stream(spark, source, f"{out_dir}/lines", f"{out_dir}/_checkpoint",
                            max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return current_status(spark, f"{out_dir}/lines")
