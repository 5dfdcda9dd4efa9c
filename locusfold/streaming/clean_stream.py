"""Streaming cleaning of association rows as files arrive.

Row-level rules (well-formed id, outside the MHC, ':SNP' only) are applied
as rows arrive; significance needs all rows of a trait, so the stream keeps
every row that is either a cleaning candidate or itself significant, with
two flags, in an exactly-once file sink. The cleaned table at any point is
the candidate rows of traits that have at least one significant row seen so
far: one batch semi-join over the sink, no streaming state at all. When the
stream has read everything, the result equals the batch cleaning job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import variants as V
from ..operators.clean import with_parsed_snp

STREAM_COLUMNS = ["cpg", "snp", "pos", "chr", "Z", "pval"]


def flagged_rows(raw: DataFrame, threshold: float = V.GENOME_WIDE_P) -> DataFrame:
    """Rows worth keeping, with ``candidate`` (passes row rules) and ``sig_row`` flags."""
    parsed = with_parsed_snp(raw.filter(F.col("cpg").isNotNull()))
    candidate = F.col("valid") & ~V.in_mhc("snp", "pos") & V.is_snp_kind("snp")
    sig_row = V.is_significant_row("pval", threshold)
    return (parsed.withColumns({"candidate": candidate, "sig_row": sig_row,
                                "Z": V.z_score("beta_a1", "se")})
            .filter(F.col("candidate") | F.col("sig_row"))
            .select(*STREAM_COLUMNS, "candidate", "sig_row"))


def start_clean_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming query reading association files under ``source``.

    ``source`` is a folder (or path pattern) of Parquet files with the raw
    association columns. Returns the StreamingQuery; restarting with the
    same ``checkpoint`` resumes after the last committed batch.
    """
    reader = spark.readStream.schema(schemas.ASSOC_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)
    writer = (flagged_rows(raw).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def cleaned_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The cleaned rows implied by everything the stream has committed so far."""
    rows = spark.read.parquet(sink)
    sig = rows.filter(F.col("sig_row")).select("cpg").distinct()
    return rows.filter(F.col("candidate")).join(sig, "cpg", "left_semi").select(*STREAM_COLUMNS)


def run_clean_stream(spark: SparkSession, source: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now under ``source`` and return the cleaned rows."""
    q = start_clean_stream(spark, source, f"{out_dir}/rows", f"{out_dir}/_checkpoint",
                           max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return cleaned_from_sink(spark, f"{out_dir}/rows")
