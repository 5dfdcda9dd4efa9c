"""Streaming jobs: files arriving in several batches, restart from the checkpoint."""

import os
import tempfile

import pyspark.sql.functions as F

from locusfold.operators import clean as C
from locusfold.operators import runs as U
from locusfold.sources import tables as S
from locusfold.streaming import clean_stream, run_status


def _split_into(df, folder, parts):
    df.repartition(parts).write.parquet(folder)
    return sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_clean_stream_restart_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    assoc = spark.read.parquet(f"{root}/assoc_raw.parquet")
    work = tempfile.mkdtemp(prefix="run-")
    staged, landing = f"{work}/staged", f"{work}/landing"
    files = _split_into(assoc, staged, 6)
    os.makedirs(landing)
    for name in files[:3]:
        os.link(f"{staged}/{name}", f"{landing}/{name}")
    out = f"{work}/out"
    q = clean_stream.start_clean_stream(spark, landing, f"{out}/rows", f"{out}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    for name in files[3:]:
        os.link(f"{staged}/{name}", f"{landing}/{name}")
    q = clean_stream.start_clean_stream(spark, landing, f"{out}/rows", f"{out}/ck", max_files_per_trigger=2)
    q.awaitTermination()
    got = clean_stream.cleaned_from_sink(spark, f"{out}/rows")
    want = C.clean_associations(S.read_associations(spark, f"{root}/assoc_raw.parquet")).select(
        *clean_stream.STREAM_COLUMNS)
    assert _rows(got) == _rows(want)


def test_status_stream_with_late_lines_and_restart(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    log = spark.read.parquet(f"{root}/run_log.parquet")
    work = tempfile.mkdtemp(prefix="run-")
    staged, landing = f"{work}/staged", f"{work}/landing"
    # newest lines first, so older lines arrive late
    files = _split_into(log.orderBy(F.col("ts").desc()).coalesce(1).repartitionByRange(4, F.col("ts").desc()),
                        staged, 4)
    os.makedirs(landing)
    out = f"{work}/out"
    for batch in (files[:2], files[2:]):
        for name in batch:
            os.link(f"{staged}/{name}", f"{landing}/{name}")
        q = run_status.start_status_stream(spark, landing, f"{out}/status", f"{out}/ck", max_files_per_trigger=1)
        q.awaitTermination()
    got = run_status.current_status(spark, f"{out}/status")
    want = U.latest_status(S.read_run_log(spark, f"{root}/run_log.parquet"))
    assert _rows(got.select("cpg", "ts", "status", "attempts")) == _rows(want.select("cpg", "ts", "status", "attempts"))
