"""Validation and merging of per-trait fine-mapping result files.

Result rows arrive stacked with the name of the file they came from. Only
files named ``<trait>_susie.csv`` count; a counted file is rejected when its
non-null trait ids are several, or one that differs from the name. Checks
are grouped aggregates per file, so a large file never has to be held
whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..session import checkpoint_root

RESULT_SUFFIX = "_susie.csv"


def name_id(file_name: str = "file_name"):
    """The trait that a file's name tells, null for names of another form."""
    name = F.col(file_name)
    return F.when(name.endswith(RESULT_SUFFIX),
                  F.expr(f"substring({file_name}, 1, length({file_name}) - {len(RESULT_SUFFIX)})"))


def result_file_check(files: DataFrame) -> DataFrame:
    """One row per file: matches, name_id, rows, ids, problem."""
    per = (files.groupBy("file_name")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_distinct("cpg").alias("ids"),
                F.min("cpg").alias("_one_id")))
    matches = F.col("file_name").endswith(RESULT_SUFFIX)
    problem = (F.when(~matches, "SKIPPED")
                .when(F.col("ids") > 1, "MULTIPLE_IDS")
                .when((F.col("ids") == 1) & (F.col("_one_id") != F.col("name_id")), "ID_MISMATCH")
                .otherwise("OK"))
    return (per.withColumn("name_id", name_id())
            .select("file_name", matches.alias("matches"), "name_id", "rows", "ids", problem.alias("problem")))


def merge_results(files: DataFrame, on_invalid: str = "reject") -> DataFrame:
    """Rows of the valid counted files, every column as stored.

    ``on_invalid='reject'`` drops rejected files (see ``result_file_check``
    for the reasons); ``'fail'`` makes the job fail on the first rejected
    file, naming it. No counted file at all is always an error.
    """
    check = result_file_check(files)
    counted = check.filter(F.col("matches"))
    if on_invalid == "fail":
        counted = counted.withColumn(
            "problem", F.when(F.col("problem") != "OK",
                              F.raise_error(F.concat(F.lit("invalid result file "), F.col("file_name"),
                                                     F.lit(": "), F.col("problem"))))
                        .otherwise(F.col("problem")))
    elif on_invalid != "reject":
        raise ValueError("on_invalid must be 'reject' or 'fail'")
    if counted.isEmpty():
        raise ValueError(f"no result file name ends with {RESULT_SUFFIX}")
    return rows_of_valid(files, counted)


def rows_of_valid(files: DataFrame, check: DataFrame) -> DataFrame:
    """Rows of the files that ``check`` finds in order."""
    valid = check.filter(F.col("problem") == "OK").select("file_name")
    return files.join(valid, "file_name", "left_semi").select(*schemas.RESULT_FILES.fieldNames())


def csv_file_check(files: DataFrame) -> DataFrame:
    """One row per CSV result file (``tables.read_result_csv_folder``): file_name, rows, problem.

    A file's trait is its name without ``.csv`` and then without ``_susie``.
    """
    trait = F.regexp_replace(F.regexp_replace("file_name", r"\.csv\z", ""), r"_susie\z", "")
    per = files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or(F.array_position("header", F.lit("cpg")) > 0).alias("_has_id"),
        F.min("cpg").alias("_least"), F.max("cpg").alias("_greatest"))
    problem = (F.when(~F.col("_has_id"), "NO_ID_COLUMN").when(F.col("_least") != F.col("_greatest"), "MULTIPLE_IDS")
               .when(F.col("_least") != trait, "ID_MISMATCH").otherwise("OK"))
    return per.select("file_name", "rows", problem.alias("problem"))


def colocalisation(files: DataFrame) -> DataFrame:
    """Per pair of traits with common variants: cpg_a, cpg_b, shared, clpp and top_idx.

    ``clpp`` sums, over the common variants, the product of both traits' inclusion
    probabilities; ``top_idx`` has the greatest product (ties: least idx). A trait is
    that of its file's name. The result has a row for every such pair, so the join on
    the variant grows with the pairs that share it; adaptive execution splits hot ones.
    """
    pip = F.coalesce(F.nanvl("pip", F.lit(0.0)), F.lit(0.0))
    rows = rows_of_valid(files, result_file_check(files)).select(name_id().alias("cpg"), "idx", pip.alias("pip"))
    best = rows.groupBy("cpg", "idx").agg(F.max("pip").alias("pip"))
    a = best.select(F.col("cpg").alias("cpg_a"), "idx", F.col("pip").alias("pip_a"))
    b = best.select(F.col("cpg").alias("cpg_b"), "idx", F.col("pip").alias("pip_b"))
    both = F.col("pip_a") * F.col("pip_b")
    return (a.join(b, "idx").filter("cpg_a < cpg_b").groupBy("cpg_a", "cpg_b")
            .agg(F.count(F.lit(1)).alias("shared"), F.sum(both).alias("clpp"),
                 F.max(F.struct(both.alias("p"), (-F.col("idx")).alias("first"))).alias("_top"))
            .select("cpg_a", "cpg_b", "shared", "clpp", (-F.col("_top.first")).alias("top_idx")))


def merge_report(files: DataFrame) -> DataFrame:
    """One row: files seen, counted, rejected and merged, and rows merged."""
    check = result_file_check(files)
    return check.agg(
        F.count(F.lit(1)).alias("files_seen"),
        F.sum(F.when(F.col("matches"), 1).otherwise(0)).cast("bigint").alias("files_counted"),
        F.sum(F.when(F.col("matches") & (F.col("problem") != "OK"), 1).otherwise(0)).cast("bigint")
         .alias("files_rejected"),
        F.sum(F.when(F.col("problem") == "OK", 1).otherwise(0)).cast("bigint").alias("files_merged"),
        F.coalesce(F.sum(F.when(F.col("problem") == "OK", F.col("rows"))), F.lit(0)).cast("bigint")
         .alias("rows_merged"))


def completed_from_files(files: DataFrame) -> DataFrame:
    """Trait ids that have a result file by name (contents not checked)."""
    return (files.select("file_name").distinct()
            .filter(F.col("file_name").endswith(RESULT_SUFFIX))
            .select(name_id().alias("cpg")).distinct())


def _named_rows(files: DataFrame) -> DataFrame:
    return files.filter(F.col("file_name").endswith(RESULT_SUFFIX) & F.col("cpg").isNotNull())


def credible_set_members(files: DataFrame) -> DataFrame:
    """One row per (result row, credible-set label)."""
    return (_named_rows(files).filter(F.col("cs_id").isNotNull())
            .select("cpg", F.explode(F.split("cs_id", ";", -1)).alias("cs"), "idx", "snp", "pip"))


def credible_set_sizes(files: DataFrame) -> DataFrame:
    """Per (trait, label): distinct variants, summed pip and the top variant."""
    m = credible_set_members(files)
    return (m.groupBy("cpg", "cs")
            .agg(F.count_distinct("idx").alias("variants"),
                 F.sum("pip").alias("pip_sum"),
                 F.min(F.struct((-F.col("pip")).alias("np"), F.col("idx"))).alias("_top"))
            .select("cpg", "cs", "variants", "pip_sum", F.col("_top.idx").alias("top_idx")))


def shared_cs_variants(files: DataFrame) -> DataFrame:
    """Panel variants in credible sets of two or more traits."""
    rows = _named_rows(files).filter(F.col("cs_id").isNotNull())
    return (rows.groupBy("idx")
            .agg(F.min("snp").alias("snp"), F.count_distinct("cpg").alias("traits"),
                 F.max("pip").alias("max_pip"))
            .filter(F.col("traits") >= 2))


def top_pip_per_trait(files: DataFrame) -> DataFrame:
    """Per trait: the variant with greatest pip, summed pip and credible-set membership."""
    rows = _named_rows(files).filter(F.col("pip").isNotNull())
    best = F.min(F.struct((-F.col("pip")).alias("np"), F.col("idx"), F.col("snp"),
                          F.col("pip"), F.col("cs_id").isNotNull().alias("in_cs")))
    return (rows.groupBy("cpg")
            .agg(best.alias("_b"), F.sum("pip").alias("pip_sum"))
            .select("cpg", F.col("_b.idx").alias("idx"), F.col("_b.snp").alias("snp"),
                    F.col("_b.pip").alias("top_pip"), "pip_sum", F.col("_b.in_cs").alias("in_cs")))



def _by_file(files: DataFrame) -> DataFrame:
    """Rows of the valid files under the trait of their file's name."""
    return rows_of_valid(files, result_file_check(files)).withColumn("cpg", name_id())


def trait_modules(files: DataFrame) -> DataFrame:
    """Traits grouped by shared credible-set variants, over any number of steps.

    Per trait: module (the least trait id that it is linked to), traits in the module and its distinct variants.

    Every trait starts as a module of its own. In a round it takes the least module found at any of its
    variants, and then that of the trait which names this module, so long chains take few rounds.
    """
    checkpoint_root(files.sparkSession)
    rows = _by_file(files).filter("cs_id <> ''").select("cpg", "idx").distinct().checkpoint()
    modules = rows.select("cpg", F.col("cpg").alias("module")).distinct()
    while True:
        at_variant = rows.join(modules, "cpg").groupBy("idx").agg(F.min("module").alias("least"))
        nearest = rows.join(at_variant, "idx").groupBy("cpg").agg(F.min("least").alias("near"))
        named = modules.select(F.col("cpg").alias("near"), F.col("module").alias("far"))
        moved = nearest.join(named, "near").join(modules, "cpg").select("cpg", F.least("near", "far").alias("new"), "module").checkpoint()
        modules = moved.select("cpg", F.col("new").alias("module"))
        if moved.filter("new <> module").isEmpty():
            break
    sizes = rows.join(modules, "cpg").groupBy("module").agg(F.count_distinct("cpg").alias("traits"), F.count_distinct("idx").alias("variants"))
    return modules.join(sizes, "module").select("cpg", "module", "traits", "variants")


def stale_results(files: DataFrame, matched: DataFrame) -> DataFrame:
    """Earlier results whose associations have changed: per trait, variants that are the same, changed, gone and added.

    A variant is the same if both sides hold the same set of effect, standard error, sample size and flip.
    """
    def facts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cpg", "idx").agg(F.sort_array(F.collect_set(F.struct(
            F.col("beta_a1") + F.lit(0.0), F.col("se") + F.lit(0.0), "samplesize", "flipped"))).alias(name))
    earlier = _by_file(files)
    current = matched.join(earlier.select("cpg").distinct(), "cpg", "left_semi")
    both = facts(earlier, "old").join(facts(current, "new"), ["cpg", "idx"], "full")
    counts = both.groupBy("cpg").agg(
        F.count_if(F.col("old") == F.col("new")).alias("same"), F.count_if(F.col("old") != F.col("new")).alias("changed"),
        F.count_if(F.col("new").isNull()).alias("gone"), F.count_if(F.col("old").isNull()).alias("added"))
    return counts.withColumn("stale", F.col("changed") + F.col("gone") + F.col("added") > 0)
