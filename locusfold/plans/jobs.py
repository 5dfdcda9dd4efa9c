"""End-to-end jobs that read inputs, run the analysis and write tables.

Each job takes input paths and an output folder, writes Parquet tables and
returns small DataFrames describing what it wrote. Written tables are read
back for the reports, so a report always describes the data on disk, and
long plans are cut at those tables (a lost executor then recomputes from
the last written table, not from the raw input).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import clean as C
from ..operators import finemap as FM
from ..operators import harmonise as H
from ..operators import ld as M
from ..operators import locus as L
from ..operators import results as R
from ..operators.large_locus import fit_large_locus
from ..session import checkpoint_root, work_path
from ..sources import delimited as D
from ..sources import sinks
from ..sources import tables as S
from ..sources.solver_files import export_solver_inputs
from .inputs import Inputs


def clean_job(spark: SparkSession, assoc_path: str, out_dir: str, fmt: str = "parquet") -> dict:
    """Clean raw associations; write ``trait_profile``, ``rows`` and ``clean_report``.

    The raw rows are scanned twice: once for the per-trait profile (significance and
    rows kept by each step), and once to write the cleaned rows of the significant traits
    and the quarantined rows, each in a folder of its own under ``rows``. The write counts
    both as it goes. The report is an aggregate of the profile.

    Returns the paths, the report rows (step, rows, traits), the counts of rows
    written and the share of significant traits among all traits.
    """
    assoc = S.read_associations(spark, assoc_path, fmt=fmt)
    sinks.write_table(C.trait_profile(assoc), f"{out_dir}/trait_profile")
    profile = spark.read.parquet(f"{out_dir}/trait_profile")
    significant = profile.filter(F.col("significant")).select("cpg")
    written = sinks.write_parts(C.sorted_rows(assoc, significant), f"{out_dir}/rows", "outcome", ["clean", "quarantine"])
    sinks.write_table(C.clean_report_from_profile(profile), f"{out_dir}/clean_report")
    report = spark.read.parquet(f"{out_dir}/clean_report")
    by_step = {r["step"]: r for r in report.collect()}
    share = (by_step["significant"]["traits"] / by_step["raw"]["traits"]) if by_step["raw"]["traits"] else 0.0
    return {"clean": f"{out_dir}/rows/outcome=clean", "quarantine": f"{out_dir}/rows/outcome=quarantine",
            "profile": f"{out_dir}/trait_profile", "written": written,
            "report": [r.asDict() for r in by_step.values()], "significant_share": share}


def validate_associations(df: DataFrame) -> None:
    """Raise when the table lacks a ``cpg`` column or has no rows."""
    if "cpg" not in df.columns:
        raise ValueError("association table has no cpg column")
    if df.isEmpty():
        raise ValueError("association table is empty")


def split_by_trait_job(clean: DataFrame, out_path: str, buckets: int = 64) -> DataFrame:
    """Write cleaned rows laid out by trait; return (cpg, rows saved), read back from disk.

    Traits of the input that are missing from the written table (none,
    unless a write was lost) come back with rows = 0, so the report shows
    traits saved and failed.
    """
    validate_associations(clean)
    sinks.write_by_trait(clean, out_path, buckets=buckets)
    saved = clean.sparkSession.read.parquet(out_path).groupBy("cpg").agg(F.count(F.lit(1)).alias("rows"))
    wanted = clean.filter(F.col("cpg").isNotNull()).select("cpg").distinct()
    return (wanted.join(saved, "cpg", "left")
            .select("cpg", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def read_loci(spark: SparkSession, path: str) -> DataFrame:
    """Harmonised rows as ``prepare_loci_job`` wrote them; where no row matched there is no file to tell the schema."""
    return spark.read.schema(schemas.HARMONISED).parquet(path).select(*schemas.HARMONISED_COLUMNS)


def prepare_loci_job(inputs: Inputs, out_dir: str, af_source: str = "study") -> dict:
    """Lead, window and harmonisation for every significant trait.

    Writes ``loci`` (harmonised rows laid out by trait), ``match_report``,
    ``prep_status`` (NO_MATCH and DUPLICATE_IDX among the others) and ``invalid_loci``
    (traits with variants that lie on no known chromosome). The window is computed once.
    """
    sinks.write_table(inputs.window, f"{out_dir}/window")
    window = inputs.spark.read.schema(schemas.CLEAN).parquet(f"{out_dir}/window")
    matched = H.harmonise(window, inputs.panel, af_source=af_source)
    sinks.write_by_trait(matched, f"{out_dir}/loci", sort_cols=("cpg", "idx"))
    loci = read_loci(inputs.spark, f"{out_dir}/loci")
    sinks.write_table(H.match_report(window, inputs.panel), f"{out_dir}/match_report")
    requested = inputs.significance.filter("significant").select("cpg")
    sinks.write_table(H.prep_status(requested, inputs.significance, inputs.lead, loci), f"{out_dir}/prep_status")
    sinks.write_table(L.invalid_traits(window), f"{out_dir}/invalid_loci")
    return {"loci": f"{out_dir}/loci", "match_report": f"{out_dir}/match_report",
            "prep_status": f"{out_dir}/prep_status", "invalid_loci": f"{out_dir}/invalid_loci"}


def write_fit(loci: DataFrame, ld: DataFrame, path: str, batches: DataFrame | None = None,
              most_variants: int = FM.MOST_VARIANTS, **model) -> DataFrame:
    """Fit every trait, write the fit table to ``path`` and return it read back.

    Traits with more than ``most_variants`` rows are fit one after the other, each with its
    correlation matrix spread over all executors; ``most_mismatch`` does not apply to them.
    """
    sizes = loci.groupBy("cpg").agg(F.count(F.lit(1)).alias("rows"))
    large = [row["cpg"] for row in sizes.filter(F.col("rows") > most_variants).collect()]
    others = loci.filter(~F.col("cpg").isin(large)) if large else loci
    sinks.write_table(FM.fit_susie(others, ld, batches, most_variants=most_variants, **model), path)
    spread = {key: value for key, value in model.items() if key not in ("partitions", "most_mismatch")}
    for cpg in large:
        sinks.write_table(fit_large_locus(loci.filter(F.col("cpg") == cpg), ld, **spread), path, mode="append")
    return loci.sparkSession.read.parquet(path)


def finemap_job(spark: SparkSession, loci: DataFrame, ld: DataFrame, out_dir: str,
                batches: DataFrame | None = None, **model) -> dict:
    """Fit every trait, write ``fit``, ``results``, ``effects`` and append ``status_log``.

    With ``batches`` (cpg, batch) neighbouring traits share one LD read.
    The fit table is written once and both result tables are cut from it.
    """
    fit = write_fit(loci, ld, f"{out_dir}/fit", batches, **model)
    sinks.write_table(FM.results_from_fit(fit, loci, model.get("on_duplicate", "fail")), f"{out_dir}/results")
    sinks.write_table(FM.effects_from_fit(fit), f"{out_dir}/effects")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    status = FM.status_from_fit(fit).select(F.lit(now).cast("timestamp").alias("ts"), "cpg", "status")
    sinks.write_table(status, f"{out_dir}/status_log", mode="append")
    return {"fit": f"{out_dir}/fit", "results": f"{out_dir}/results", "effects": f"{out_dir}/effects",
            "status_log": f"{out_dir}/status_log"}


def ld_tiles_job(spark: SparkSession, ld_path: str, out_path: str) -> DataFrame:
    """Write the panel's correlation matrix as square tiles, neighbours together; return them read back."""
    sinks.write_table(M.tiles(S.read_ld(spark, ld_path)).sortWithinPartitions("block_row", "block_col"), out_path)
    return spark.read.schema(M.TILES).parquet(out_path)


def export_solver_inputs_job(loci: DataFrame, ld: DataFrame, out_dir: str) -> DataFrame:
    """Write each trait's solver files to ``out_dir/files``; return the table of what they hold."""
    sinks.write_table(export_solver_inputs(loci, ld, f"{out_dir}/files"), f"{out_dir}/written")
    return loci.sparkSession.read.parquet(f"{out_dir}/written")


def merge_job(files: DataFrame, out_path: str, on_invalid: str = "reject") -> DataFrame:
    """Validate and stack result rows; write the merged table in order of file name and return the merge report."""
    merged = R.merge_results(files, on_invalid=on_invalid)
    sinks.write_table(merged.repartitionByRange("file_name").sortWithinPartitions("file_name"), out_path)
    return R.merge_report(files)


def load_associations_job(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write the typed table of a delivery of association CSV files; return it read back."""
    sinks.write_table(S.read_associations(spark, folder, fmt="csv", keep_unused=True), out_path)
    return spark.read.parquet(out_path)


def load_large_delivery_job(spark: SparkSession, path: str, out_dir: str) -> dict:
    """Load the association table from a gzip CSV file of any size, parsed by many tasks.

    Writes ``table`` and ``unreadable`` (cpg, snp and, as ``column: text``, the values that are not
    of their column's type; these are null in the table). Returns the paths and the number of such records.
    """
    rows = D.read_large_gzip(spark, path, schemas.ASSOC_RAW, S.ASSOC_REQUIRED)
    return _with_problems(rows.drop("file"), out_dir, "cpg", "snp")


def _with_problems(rows: DataFrame, out_dir: str, *named: str) -> dict:
    """Write ``rows`` once; cut ``table`` and the report of unreadable values from what was written."""
    spark = rows.sparkSession
    sinks.write_table(rows, f"{out_dir}/table")
    sinks.write_table(spark.read.schema(rows.schema).parquet(f"{out_dir}/table").filter(F.size("unreadable") > 0).select(*named, "unreadable"),
                      f"{out_dir}/unreadable")
    count = spark.read.parquet(f"{out_dir}/unreadable").count()
    return {"table": f"{out_dir}/table", "unreadable": f"{out_dir}/unreadable", "unreadable_records": count}


def load_trait_files_job(spark: SparkSession, requests: DataFrame, folder: str, out_dir: str) -> dict:
    """Load the per-trait CSV files of requested traits (a ``cpg`` column), plain or compressed.

    Writes ``table``, ``unreadable`` and ``no_data``: the traits without a file or without rows in it.
    """
    found = D.read_trait_files(requests, folder, schemas.CLEAN)
    sinks.write_table(found, f"{out_dir}/read")
    found = spark.read.schema(found.schema).parquet(f"{out_dir}/read")
    sinks.write_table(found.filter("found is null").select(F.col("trait").alias("cpg"), F.lit("NO_DATA").alias("status"), "file"), f"{out_dir}/no_data")
    paths = _with_problems(found.filter("found is not null").drop("found", "file"), out_dir, "trait")
    return {**paths, "no_data": f"{out_dir}/no_data"}


def load_solver_results_job(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Merge the per-trait result files of an earlier run as R wrote them, with NA for missing values.

    Writes ``merged`` in order of file name and ``file_check`` with the problem of each rejected file.
    """
    sinks.write_table(S.read_result_csv_folder(spark, folder, "*" + R.RESULT_SUFFIX, "NA").drop("header"), f"{out_dir}/read")
    files = spark.read.parquet(f"{out_dir}/read")
    sinks.write_table(R.result_file_check(files), f"{out_dir}/file_check")
    merged = R.merge_results(files)
    sinks.write_table(merged.repartitionByRange("file_name").sortWithinPartitions("file_name"), f"{out_dir}/merged")
    return {"merged": f"{out_dir}/merged", "file_check": f"{out_dir}/file_check"}


def merge_csv_job(spark: SparkSession, folder: str, out_dir: str, pattern: str = "*.csv") -> dict:
    """Merge the result CSV files of ``folder`` whose name matches ``pattern``.

    Writes ``merged`` and ``file_check`` (file_name, rows and the problem of each
    rejected file). Raises when no file matches or none is left.
    """
    sinks.write_table(S.read_result_csv_folder(spark, folder, pattern), f"{out_dir}/read")
    files = spark.read.parquet(f"{out_dir}/read")
    sinks.write_table(R.csv_file_check(files), f"{out_dir}/file_check")
    check = spark.read.parquet(f"{out_dir}/file_check")
    totals = check.agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("problem") == "OK").alias("merged"),
                       F.coalesce(F.sum(F.when(F.col("problem") == "OK", F.col("rows"))), F.lit(0)).alias("rows")).first()
    if not totals["merged"]:
        raise ValueError(f"none of {totals['files']} files named {pattern} in {folder} can be merged")
    sinks.write_table(R.rows_of_valid(files, check), f"{out_dir}/merged")
    return {"merged": f"{out_dir}/merged", "file_check": f"{out_dir}/file_check",
            "files_merged": totals["merged"], "rows_merged": totals["rows"]}


REQUEST_LOG = "ts timestamp, cpg string, status string, rows bigint, run string"


def request_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines of ``finemap_requested_job``: one per trait and attempt."""
    try:
        return spark.read.schema(REQUEST_LOG).parquet(f"{out_dir}/status_log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], REQUEST_LOG)


def requested_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Result rows of all finished traits; rows of a run that stopped before it logged a trait don't count."""
    finished = request_log(spark, out_dir).filter("status = 'SUCCESS'").select("run", "cpg")
    return spark.read.parquet(f"{out_dir}/results").join(finished, ["run", "cpg"], "left_semi").drop("run")


def finemap_requested_job(spark: SparkSession, root: str, out_dir: str, **model) -> DataFrame:
    """Fit the requested traits that have no result yet; return cpg, status and rows of every requested id.

    A trait has a result when ``finemap_files`` names its file or an earlier call with
    the same ``out_dir`` finished it: it is SKIPPED. Each call adds its result rows in
    a folder of its own and then a log line for each trait that it attempted. The line
    is what makes a trait finished, so a call that was stopped leaves nothing half done:
    the next one fits again what has no line.
    """
    t = Inputs(spark, root)
    in_files = (t.result_files.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
                .select(R.name_id().alias("cpg"), "rows").filter("cpg is not null"))
    in_log = request_log(spark, out_dir).filter("status = 'SUCCESS'").select("cpg", "rows")
    done = in_files.unionByName(in_log.join(in_files, "cpg", "left_anti"))
    checkpoint_root(spark)
    # Saved before anything is written, as the log tells what is done.
    known = t.requested_ids.join(done, "cpg", "left").checkpoint()
    pending = known.filter("rows is null").select("cpg")

    todo = Inputs(spark, root, traits=pending)
    loci = todo.matched_checkpoint
    ready = H.prep_status(pending, todo.significance, todo.lead, loci).checkpoint()
    run = uuid.uuid4().hex
    fit = write_fit(loci, todo.ld, f"{out_dir}/fits/run={run}", **model)
    result_path = f"{out_dir}/results/run={run}"
    sinks.write_table(FM.results_from_fit(fit, loci, model.get("on_duplicate", "fail")), result_path)
    rows = spark.read.parquet(result_path).groupBy("cpg").agg(F.count(F.lit(1)).alias("rows"))
    now = dt.datetime.now(dt.timezone.utc)
    lines = (ready.join(FM.status_from_fit(fit).select("cpg", F.col("status").alias("fitted")), "cpg", "left").join(rows, "cpg", "left")
             .select(F.lit(now).alias("ts"), "cpg", F.coalesce("fitted", "status").alias("status"),
                     F.coalesce("rows", F.lit(0)).alias("rows"), F.lit(run).alias("run")))
    sinks.write_table(lines, f"{out_dir}/status_log", mode="append")

    attempted = request_log(spark, out_dir).filter(F.col("run") == run)
    short = F.when(F.col("status").startswith("FAILED"), "FAILED").otherwise(F.col("status"))
    return (known.filter("rows is not null").select("cpg", F.lit("SKIPPED").alias("status"), "rows")
            .unionByName(attempted.select("cpg", short.alias("status"), "rows")))


def run_pipeline(spark: SparkSession, root: str, out_dir: str | None = None, batched: bool = True,
                 **model) -> dict:
    """Clean, prepare loci and fine-map the tables under ``root`` into ``out_dir``."""
    out_dir = out_dir or work_path(spark, "pipeline")
    raw = Inputs(spark, root)
    paths = clean_job(spark, raw.path("assoc_raw"), f"{out_dir}/clean")
    # Later steps start from the written cleaned table and profile, not the raw rows.
    t = Inputs(spark, root, clean_path=paths["clean"], profile_path=paths["profile"])
    prep = prepare_loci_job(t, f"{out_dir}/prepare")
    loci = read_loci(spark, prep["loci"])
    batches = L.genomic_batches(t.lead, 25) if batched else None
    fm = finemap_job(spark, loci, t.ld, f"{out_dir}/finemap", batches=batches, **model)
    return {**paths, **prep, **fm}


