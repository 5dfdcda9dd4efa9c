"""Jobs that write tables, their guards, and the distributed ranking helper."""

import os
import tempfile

import pytest
import pyspark.sql.functions as F
from pyspark.sql import Window

from locusfold.operators import clean as C
from locusfold.operators import results as R
from locusfold.operators.ranking import global_rank
from locusfold.plans import jobs
from locusfold.plans.inputs import Inputs
from tables import assoc_row, write_tables


def test_global_rank_equals_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    got = global_rank(df, [F.col("k"), F.col("id")], partitions=7)
    want = df.withColumn("rank", F.row_number().over(Window.orderBy("k", "id")))
    assert sorted(got.select("id", "rank").collect()) == sorted(want.select("id", "rank").collect())


def test_clean_job_writes_tables_and_report(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-")
    res = jobs.clean_job(spark, os.path.join(data_dir, "sf0.001", "assoc_raw.parquet"), out)
    steps = [r["step"] for r in res["report"]]
    assert set(steps) == {"raw", "significant", "no_mhc", "snps_only"}
    assert spark.read.parquet(res["clean"]).count() == [r for r in res["report"] if r["step"] == "snps_only"][0]["rows"]
    assert 0 < res["significant_share"] <= 1


def test_merge_rejects_or_fails_on_bad_files(spark, data_dir):
    files = Inputs(spark, os.path.join(data_dir, "odd")).result_files
    bad = R.result_file_check(files).filter("problem IN ('MULTIPLE_IDS', 'ID_MISMATCH')").count()
    assert bad > 0
    with pytest.raises(Exception, match="invalid result file"):
        R.merge_results(files, on_invalid="fail").collect()
    renamed = files.withColumn("file_name", F.concat("file_name", F.lit(".bak")))
    with pytest.raises(ValueError, match="no result file"):
        R.merge_results(renamed)


def test_pipeline_end_to_end(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-")
    paths = jobs.run_pipeline(spark, os.path.join(data_dir, "sf0.001"), out)
    results = spark.read.parquet(paths["results"])
    status = spark.read.parquet(paths["status_log"])
    assert results.count() > 0
    ok = {r.cpg for r in status.filter("status = 'SUCCESS'").collect()}
    assert {r.cpg for r in results.select("cpg").distinct().collect()} == ok


def test_result_csv_folder_reader(spark):
    # result files made up for the test
    from locusfold import schemas
    from locusfold.sources import tables as S
    folder = tempfile.mkdtemp(prefix="run-")
    row = {c: None for c in schemas.RESULT.fieldNames()}
    row.update(cpg="cg1", snp="chr1:5:SNP", idx=1, pip=0.5, chr="1", pos=5, flipped=False,
               post_mean_beta=0.1, post_sd_beta=0.01)
    df = spark.createDataFrame([tuple(row[c] for c in schemas.RESULT.fieldNames())], schemas.RESULT)
    df.coalesce(1).write.option("header", "true").csv(f"{folder}/cg1_susie.csv")
    got = S.read_result_csv_folder(spark, f"{folder}/cg1_susie.csv", pattern="*.csv").collect()
    assert len(got) == 1 and got[0].pip == 0.5 and got[0].file_name.endswith(".csv")


def _rows(df):
    return sorted(tuple(repr(v) for v in r) for r in df.collect())


def test_clean_job_tables_equal_the_queries_from_raw_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="run-")
    res = jobs.clean_job(spark, os.path.join(root, "assoc_raw.parquet"), out)
    raw = Inputs(spark, root)
    written = Inputs(spark, root, clean_path=res["clean"], profile_path=res["profile"])
    assert _rows(written.clean) == _rows(raw.clean)
    assert _rows(written.significance.filter("cpg IS NOT NULL")) == _rows(raw.significance)
    profile = spark.read.parquet(res["profile"])
    assert profile.count() == profile.select("cpg").distinct().count()
    assert _rows(written.matched) == _rows(raw.matched)


def test_cleaning_counts_what_it_writes(spark, data_dir):
    t = Inputs(spark, os.path.join(data_dir, "odd"))
    res = jobs.clean_job(spark, t.path("assoc_raw"), tempfile.mkdtemp(prefix="run-"))
    quarantine = spark.read.parquet(res["quarantine"]).select("cpg", "snp", "reason")
    assert _rows(quarantine) == _rows(C.quarantine_malformed(t.assoc)) and res["written"]["quarantine"] == quarantine.count() > 0
    assert res["written"]["clean"] == spark.read.parquet(res["clean"]).count() == next(r["rows"] for r in res["report"] if r["step"] == "snps_only")
    # Without significant traits there is an empty cleaned table; without bad rows an empty quarantine.
    one = write_tables(spark, assoc_raw=[assoc_row("cg1", "chr1:5:SNP", 0.5)])
    res = jobs.clean_job(spark, f"{one}/assoc_raw.parquet", tempfile.mkdtemp(prefix="run-"))
    assert res["written"] == {"clean": 0, "quarantine": 0}
    assert spark.read.parquet(res["clean"]).isEmpty() and spark.read.parquet(res["quarantine"]).isEmpty()


def test_requested_traits_resume_without_loss_or_repeats(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    root, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for name in ("assoc_raw", "panel_variants", "ld_pairs", "finemap_files"):
        os.symlink(f"{source}/{name}.parquet", f"{root}/{name}.parquet")
    requests = Inputs(spark, source).requested_ids
    # The first call gets half of the ids; the second gets all of them.
    requests.filter("crc32(cpg) % 2 = 0").write.parquet(f"{root}/trait_requests.parquet")
    first = {r.cpg: r for r in jobs.finemap_requested_job(spark, root, out, max_iter=5).collect()}
    before = _rows(jobs.requested_results(spark, out))
    # Rows of a call that stopped before it logged them.
    spark.read.parquet(f"{out}/results").drop("run").write.parquet(f"{out}/results/run=stopped")
    requests.write.mode("overwrite").parquet(f"{root}/trait_requests.parquet")
    second = {r.cpg: r for r in jobs.finemap_requested_job(spark, root, out, max_iter=5).collect()}
    assert set(second) == {r.cpg for r in requests.collect()}
    fitted = {c for c, r in first.items() if r.status == "SUCCESS"}
    assert fitted and all(second[c].status == "SKIPPED" and second[c].rows == first[c].rows for c in fitted)
    results = jobs.requested_results(spark, out)
    assert set(before) <= set(_rows(results))
    counts = {r.cpg: r["count"] for r in results.groupBy("cpg").count().collect()}
    assert counts == {c: r.rows for c, r in {**second, **{c: first[c] for c in fitted}}.items() if r.status == "SUCCESS"}


def test_csv_files_are_merged_by_pattern_and_name(spark):
    # result files made up for the test
    folder, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for name, text in {"cg1_susie.csv": "cpg,idx,pip\ncg1,1,0.5\n", "cg2.csv": "pip,cpg,idx,note\n0.25,cg2,7,x\n,,8,\n", "cg3.csv": "idx\n1\n",
                       "cg4.csv": "cpg\ncg4\ncg5\n", "cg6.csv": "cpg\ncg7\n", "cg8.csv.bak": "cpg\ncg8\n"}.items():
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
    done = jobs.merge_csv_job(spark, folder, out)
    merged = {(r.file_name, r.cpg, r.idx, r.pip) for r in spark.read.parquet(done["merged"]).collect()}
    assert merged == {("cg1_susie.csv", "cg1", 1, 0.5), ("cg2.csv", "cg2", 7, 0.25), ("cg2.csv", None, 8, None)}
    assert (done["files_merged"], done["rows_merged"]) == (2, 3)
    problems = {r.file_name: r.problem for r in spark.read.parquet(done["file_check"]).filter("problem <> 'OK'").collect()}
    assert problems == {"cg3.csv": "NO_ID_COLUMN", "cg4.csv": "MULTIPLE_IDS", "cg6.csv": "ID_MISMATCH"}
    with pytest.raises(ValueError, match="can be merged"):
        jobs.merge_csv_job(spark, folder, out, "*.tsv")
