"""Files as pandas and R write them; all rows are made up for the tests."""

import bz2
import gzip
import io
import lzma
import math
import tempfile
import time
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusfold import schemas
from locusfold.plans import jobs
from locusfold.sources import delimited as D
from locusfold.sources import tables as S

HEADER = "cpg,snp,beta_a1,se,pval,samplesize,allele1,note"


@pytest.fixture
def small_batches(spark):
    """Lines reach tasks three at a time, so that records lie across batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_gzip_file_feeds_many_tasks(spark, small_batches, line_end):
    folder = tempfile.mkdtemp(prefix="run-")
    texts = ['a "quoted" word', "two\nlines", "\n\n\n\n\n\n", "x,y", " é ", 'ends with "', '"\n"', "plain"]
    lines = [HEADER]
    for k in range(300):
        text = texts[k % len(texts)]
        quoted = '"' + text.replace('"', '""') + '"' if set(text) & set('",\n') else text
        lines.append(f"cg{k},chr1:{k}:SNP,{k / 7!r},inf,1e-300,{k}.0,{quoted},")
    with gzip.open(f"{folder}/all.csv.gz", "wt", newline="") as file:
        file.write(line_end.join(lines))  # no line end after the last record
    read = D.read_large_gzip(spark, folder, schemas.ASSOC_RAW, ("cpg", "se"))
    assert read.rdd.getNumPartitions() > 1 and read.select(F.spark_partition_id()).distinct().count() > 1
    rows = {r.cpg: r for r in read.collect()}
    assert len(rows) == 300 and read.count() == 300
    for k in range(300):
        r = rows[f"cg{k}"]
        assert (r.snp, r.beta_a1, r.se, r.pval, r.samplesize, r.allele1, r.AF) == (f"chr1:{k}:SNP", k / 7, math.inf, 1e-300, k, texts[k % len(texts)], None)


def test_blocks_of_a_large_file_are_not_gathered_in_memory(spark):
    # Spark writes a shuffle of up to 200 partitions as it comes; for more it sorts the one task's rows in memory.
    folder, usual = tempfile.mkdtemp(prefix="run-"), spark.conf.get("spark.sql.shuffle.partitions")
    with gzip.open(f"{folder}/all.csv.gz", "wt") as file:
        file.write(HEADER + "\ncg1,chr1:1:SNP,1,1,1,1,A,\n")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        assert D.read_large_gzip(spark, folder, schemas.ASSOC_RAW).rdd.getNumPartitions() <= 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_whole_numbers_with_a_point_are_read_fast(spark):
    texts = spark.range(200_000).select(F.concat("id", F.lit(".0")).alias("text"))
    began = time.monotonic()
    assert texts.agg(F.sum(D.read_as(F.col("text"), T.LongType()))).first()[0] == 199_999 * 100_000
    assert time.monotonic() - began < 10  # well under a second, unless each of them raises an error inside


def test_unreadable_values_are_reported(spark):
    folder, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    with gzip.open(f"{folder}/all.csv.gz", "wt") as file:
        file.write(f"{HEADER}\ncg1,s1,1.5,oops,0.5,7.5,A,\ncg2,s2,1,2,3e-5,1e+05,A,x\n,,,,,,,\n")
    done = jobs.load_large_delivery_job(spark, folder, out)
    table = {r.cpg: r for r in spark.read.parquet(done["table"]).collect()}
    assert set(table) == {"cg1", "cg2", None} and table["cg2"].samplesize == 100000 and table["cg1"].se is None
    assert [tuple(r) for r in spark.read.parquet(done["unreadable"]).collect()] == [("cg1", "s1", ["se: oops", "samplesize: 7.5"])]
    assert done["unreadable_records"] == 1
    with pytest.raises(Exception, match="no column hetisq in"):
        D.read_large_gzip(spark, folder, schemas.ASSOC_RAW, ("hetisq",)).collect()


def test_plain_files_are_no_gzip_deliveries(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(f"{folder}/all.csv", "w") as file:
        file.write(HEADER + "\n" + "cg1,s,1,1,1,1,A,\n" * 20000)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        with pytest.raises(Exception, match="not a gzip file"):
            D.read_large_gzip(spark, folder, schemas.ASSOC_RAW).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_trait_files_in_five_forms(spark):
    folder, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")

    def zipped(text):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            archive.writestr("any name", text)
        return buffer.getvalue()
    header = b"cpg,snp,samplesize,significant,allele1,extra\n"
    row = b'%s,s1,10000.0,True,"a\nb",x\n%s,s2,,False,,\n'
    for k, (ending, pack) in enumerate({"": bytes, ".gz": gzip.compress, ".bz2": bz2.compress, ".zip": zipped, ".xz": lzma.compress}.items()):
        with open(f"{folder}/cg{k}.csv{ending}", "wb") as file:
            file.write(pack(header + row.replace(b"%s", b"cg%d" % k)))
    for name, content in {"cg0.csv.gz": gzip.compress(header + b"cg0,late,,,,\n"), "empty.csv": b"", "bare.csv.gz": gzip.compress(header)}.items():
        with open(f"{folder}/{name}", "wb") as file:
            file.write(content)
    asked = ["cg0", "cg0", "cg1", "cg2", "cg3", "cg4", "empty", "bare", "absent", "../x", "CG1", None]
    done = jobs.load_trait_files_job(spark, spark.createDataFrame([(a,) for a in asked], "cpg string"), folder, out)
    rows = {(r.cpg, r.snp, r.samplesize, r.significant, r.allele1, r.pos) for r in spark.read.parquet(done["table"]).collect()}
    assert rows == {(f"cg{k}", *rest) for k in range(5) for rest in (("s1", 10000, True, "a\nb", None), ("s2", None, False, None, None))}
    assert spark.read.parquet(done["table"]).count() == 10
    missing = {r.cpg: r.file for r in spark.read.parquet(done["no_data"]).filter("status = 'NO_DATA'").collect()}
    assert set(missing) == {"empty", "bare", "absent", "../x", "CG1"} and missing["absent"] is None and missing["bare"].endswith("bare.csv.gz")


def test_result_files_as_r_writes_them(spark):
    folder, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for name, text in {
            "cg2_susie.csv": '"cpg","snp","pip","significant","cs_id","allele1","idx","Z"\n"cg2","a ""b""",1e-05,TRUE,NA,"",1e+05,NaN\n"cg2","NA",3,FALSE,"CS1;CS2","x",7,-Inf\n',
            "cg1_susie.csv": '"cpg","pip"\nNA,0.5\n', "cg3_susie.csv": '"cpg","pip"\n"cg4",0.5\n', "cg5_susie.csv.bak": '"cpg","pip"\n"cg5",0.5\n'}.items():
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
    done = jobs.load_solver_results_job(spark, folder, out)
    rows = [(r.file_name, r.cpg, r.snp, r.pip, r.significant, r.cs_id, r.allele1, r.idx, str(r.Z)) for r in spark.read.parquet(done["merged"]).collect()]
    assert sorted(rows, key=str) == [
        ("cg1_susie.csv", None, None, 0.5, None, None, None, None, "None"),
        ("cg2_susie.csv", "cg2", 'a "b"', 1e-5, True, None, "", 100000, "nan"), ("cg2_susie.csv", "cg2", None, 3.0, False, "CS1;CS2", "x", 7, "-inf")]
    problems = {r.file_name: r.problem for r in spark.read.parquet(done["file_check"]).collect()}
    assert problems == {"cg1_susie.csv": "OK", "cg2_susie.csv": "OK", "cg3_susie.csv": "ID_MISMATCH"}


def test_whole_numbers_with_a_point(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with gzip.open(f"{folder}/a.csv.gz", "wt") as file:
        file.write("cpg,snp,beta_a1,se,pval,samplesize\ncg1,s1,1,2,0.5,10000.0\ncg1,s2,1,2,x,\n")
    found = S.read_csv_by_name(spark, folder, schemas.ASSOC_RAW, S.ASSOC_REQUIRED).collect()
    assert {(r.snp, r.samplesize, tuple(r.unreadable)) for r in found} == {("s1", 10000, ()), ("s2", None, ("pval: x",))}
