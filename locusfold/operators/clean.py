"""Cleaning of raw association rows.

The cleaned table keeps every row of a trait that reaches genome-wide
significance anywhere (``pval < 5e-8``), minus rows in the MHC region, minus
indels and minus rows whose variant id does not parse, and adds ``pos``,
``chr`` and ``Z``. Significance is decided on all raw rows of the trait
before the other filters, so a trait whose only hit is an indel keeps its
other rows.

Skew: one trait can hold a large share of all rows. Per-trait facts are
computed with grouped aggregates (map-side partial aggregation, so a hot
trait is pre-combined in every task) and joined back, instead of window
functions that would put all rows of a trait into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import variants as V


def significance_by_trait(assoc: DataFrame, threshold: float = V.GENOME_WIDE_P) -> DataFrame:
    """One row per non-null trait: significant, min_pval (null/NaN skipped), rows."""
    return (assoc.filter(F.col("cpg").isNotNull())
            .groupBy("cpg")
            .agg(F.coalesce(F.bool_or(V.is_significant_row("pval", threshold)), F.lit(False))
                  .alias("significant"),
                 F.min(F.when(V.valid_pval("pval"), F.col("pval"))).alias("min_pval"),
                 F.count(F.lit(1)).alias("rows")))


def significant_trait_ids(assoc: DataFrame, threshold: float = V.GENOME_WIDE_P) -> DataFrame:
    """Distinct trait ids with at least one row below the threshold."""
    return (assoc.filter(F.col("cpg").isNotNull() & V.is_significant_row("pval", threshold))
            .select("cpg").distinct())


def flag_significant(assoc: DataFrame, threshold: float = V.GENOME_WIDE_P) -> DataFrame:
    """Every raw row with non-null trait, tagged with its trait's significance."""
    sig = significant_trait_ids(assoc, threshold).withColumn("significant", F.lit(True))
    return (assoc.filter(F.col("cpg").isNotNull())
            .join(sig, "cpg", "left")
            .select("cpg", "snp", "pval",
                    F.coalesce(F.col("significant"), F.lit(False)).alias("significant")))


def with_parsed_snp(df: DataFrame) -> DataFrame:
    """Add ``valid``, ``pos``, ``chr`` and ``kind`` parsed from ``snp``."""
    return df.withColumns({
        "valid": V.snp_is_valid("snp"),
        "pos": V.snp_pos("snp"),
        "chr": V.snp_chr("snp"),
        "kind": V.snp_kind("snp"),
    })


def parse_variant_ids(assoc: DataFrame) -> DataFrame:
    """One row per distinct variant id: valid, chr, pos, kind (null when invalid)."""
    return with_parsed_snp(assoc.select("snp").distinct()).select("snp", "valid", "chr", "pos", "kind")


def quarantine_malformed(assoc: DataFrame) -> DataFrame:
    """Raw rows that cannot be used, with the first failing reason.

    Reasons in order: NULL_CPG, BAD_SNP (id does not parse), BAD_PVAL (null,
    NaN or outside [0, 1]), ZERO_SE (se zero or null).
    """
    return assoc.select("cpg", "snp", _reason().alias("reason")).filter(F.col("reason").isNotNull())


def _reason() -> Column:
    p = F.col("pval")
    return (F.when(F.col("cpg").isNull(), "NULL_CPG")
             .when(~V.snp_is_valid("snp"), "BAD_SNP")
             .when(~V.valid_pval("pval") | (p < 0) | (p > 1), "BAD_PVAL")
             .when(F.col("se").isNull() | (F.col("se") == 0), "ZERO_SE"))


def _rows_of_significant_traits(assoc: DataFrame, threshold: float) -> DataFrame:
    return (assoc.filter(F.col("cpg").isNotNull())
            .join(significant_trait_ids(assoc, threshold), "cpg", "left_semi"))


def _kept_no_mhc():
    return F.col("valid") & ~V.in_mhc("snp", "pos")


def _kept_snp():
    return _kept_no_mhc() & V.is_snp_kind("snp")


def clean_rows(assoc: DataFrame, significant_ids: DataFrame) -> DataFrame:
    """Cleaned rows of the traits in ``significant_ids`` (one ``cpg`` column).

    The ids may come from a table written earlier (``trait_profile``), so a
    job that already knows its significant traits scans the raw rows once.
    """
    return candidate_rows(assoc.filter(F.col("cpg").isNotNull()).join(significant_ids.select("cpg"), "cpg", "left_semi"))


def sorted_rows(assoc: DataFrame, significant_ids: DataFrame) -> DataFrame:
    """Cleaned and quarantined rows in one pass: ``outcome`` (clean or quarantine), ``reason`` and the cleaned columns.

    A row of a significant trait can be both, as a bad p-value or a standard error of zero does not keep it out of
    the cleaned table; it then comes twice. All other rows are left out.
    """
    marked = assoc.join(significant_ids.select("cpg").distinct().withColumn("_significant", F.lit(True)), "cpg", "left")
    kept = F.col("cpg").isNotNull() & F.col("_significant") & _kept_snp()
    reason = _reason()
    outcomes = F.array_compact(F.array(F.when(kept, "clean"), F.when(reason.isNotNull(), "quarantine")))
    return (with_parsed_snp(marked).withColumns({"outcomes": outcomes, "reason": reason}).filter(F.size("outcomes") > 0)
            .withColumn("significant", F.coalesce("_significant", F.lit(False)))
            .withColumn("Z", V.z_score("beta_a1", "se"))
            .select(F.explode("outcomes").alias("outcome"), "reason", *schemas.CLEAN_COLUMNS))


def candidate_rows(assoc: DataFrame) -> DataFrame:
    """Rows that pass the row rules, in the cleaned form; those of significant traits are the cleaned rows."""
    return (with_parsed_snp(assoc.filter(F.col("cpg").isNotNull())).filter(_kept_snp())
            .withColumn("significant", F.lit(True))
            .withColumn("Z", V.z_score("beta_a1", "se"))
            .select(*schemas.CLEAN_COLUMNS))


def clean_associations(assoc: DataFrame, threshold: float = V.GENOME_WIDE_P) -> DataFrame:
    """The cleaned association table (see the module docstring)."""
    return clean_rows(assoc, significant_trait_ids(assoc, threshold))


def trait_profile(assoc: DataFrame, threshold: float = V.GENOME_WIDE_P) -> DataFrame:
    """One row per trait id (null ids form one group): what cleaning does to it.

    Columns: rows, significant (never for the null id), min_pval (null and
    NaN skipped), no_mhc_rows (well-formed and outside the MHC) and
    snp_rows (also ':SNP'). One grouped pass with map-side partial
    aggregation, so a trait holding a large share of the rows is combined in
    every task before the shuffle. The cleaning job writes it once and takes
    the significant ids, the cleaning report and the request checks from it.
    """
    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return (with_parsed_snp(assoc).groupBy("cpg")
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.col("cpg").isNotNull()
                  & F.coalesce(F.bool_or(V.is_significant_row("pval", threshold)), F.lit(False)))
                  .alias("significant"),
                 F.min(F.when(V.valid_pval("pval"), F.col("pval"))).alias("min_pval"),
                 count_if(_kept_no_mhc()).alias("no_mhc_rows"),
                 count_if(_kept_snp()).alias("snp_rows")))


def trait_facts(assoc: DataFrame, threshold: float = V.GENOME_WIDE_P) -> DataFrame:
    """One row per trait id: significant, and ``least``, the smallest valid p-value of its candidate rows.

    One aggregate straight on the raw rows, so every task combines its share of a heavy trait first.
    """
    usable = _kept_snp() & V.valid_pval("pval")
    return (with_parsed_snp(assoc.filter(F.col("cpg").isNotNull())).groupBy("cpg")
            .agg(F.coalesce(F.bool_or(V.is_significant_row("pval", threshold)), F.lit(False)).alias("significant"),
                 F.min(F.when(usable, F.col("pval"))).alias("least")))


def mhc_excluded(assoc: DataFrame, threshold: float = V.GENOME_WIDE_P) -> DataFrame:
    """Rows of significant traits dropped as lying in the MHC region."""
    # The position decides here, whatever the other parts of the id look like.
    second = F.split("snp", ":").getItem(1)
    pos = F.when(second.rlike("^[0-9]+$"), second.try_cast("bigint"))
    rows = _rows_of_significant_traits(assoc, threshold).withColumn("pos", pos)
    return rows.filter(V.in_mhc("snp", "pos")).select("cpg", "snp", "pos", "pval")


def clean_report(assoc: DataFrame, threshold: float = V.GENOME_WIDE_P) -> DataFrame:
    """Rows and distinct traits after each cleaning step, in one pass over the data.

    Steps: raw (all rows), significant (rows of significant traits),
    no_mhc (also well-formed and outside the MHC), snps_only (also ':SNP').
    """
    return clean_report_from_profile(trait_profile(assoc, threshold))


def clean_report_from_profile(profile: DataFrame) -> DataFrame:
    """The cleaning report from a ``trait_profile`` table (one row per trait)."""
    sig = F.col("significant")

    def rows_if(flag, col):
        return F.sum(F.when(flag, F.col(col))).cast("bigint")

    def traits_if(flag):
        return F.sum(F.when(flag, 1).otherwise(0)).cast("bigint")

    totals = profile.agg(
        F.sum("rows").cast("bigint").alias("raw_rows"), F.count("cpg").alias("raw_traits"),
        rows_if(sig, "rows").alias("s_rows"), traits_if(sig).alias("s_traits"),
        rows_if(sig, "no_mhc_rows").alias("m_rows"), traits_if(sig & (F.col("no_mhc_rows") > 0)).alias("m_traits"),
        rows_if(sig, "snp_rows").alias("k_rows"), traits_if(sig & (F.col("snp_rows") > 0)).alias("k_traits"))

    def step(name, rows, traits):
        return F.struct(F.lit(name).alias("step"),
                        F.coalesce(F.col(rows), F.lit(0)).cast("bigint").alias("rows"),
                        F.coalesce(F.col(traits), F.lit(0)).cast("bigint").alias("traits"))

    steps = F.array(step("raw", "raw_rows", "raw_traits"),
                    step("significant", "s_rows", "s_traits"),
                    step("no_mhc", "m_rows", "m_traits"),
                    step("snps_only", "k_rows", "k_traits"))
    return totals.select(F.inline(steps))


def conflicting_repeats(assoc_full: DataFrame) -> DataFrame:
    """(cpg, snp) pairs delivered more than once, with how many distinct versions.

    ``assoc_full`` should carry every delivered column: two rows are the same
    version only when all columns agree (null equal to null, NaN to NaN). Versions
    are told apart by two hashes of the row, so its other columns are never shuffled.
    """
    def plain(name, kind):
        return F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)  # -0.0 equals 0.0
    values = [v for name, kind in assoc_full.dtypes for v in (plain(name, kind), F.col(name).isNull())]
    rows = assoc_full.filter(F.col("cpg").isNotNull()).select("cpg", "snp", F.xxhash64(*values).alias("_a"), F.hash(*values).alias("_b"))
    versions = rows.groupBy("cpg", "snp", "_a", "_b").count()
    return (versions.groupBy("cpg", "snp")
            .agg(F.sum("count").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("rows") >= 2)
            .withColumn("conflicting", F.col("versions") > 1))


def hub_traits(assoc: DataFrame, top: int = 20, threshold: float = V.GENOME_WIDE_P) -> DataFrame:
    """The ``top`` traits by row count, with chromosome spread and significant rows."""
    per = (assoc.filter(F.col("cpg").isNotNull())
           .groupBy("cpg")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.split("snp", ":").getItem(0)).alias("chromosomes"),
                F.sum(F.when(V.is_significant_row("pval", threshold), 1).otherwise(0))
                 .cast("bigint").alias("significant_rows")))
    top_rows = per.orderBy(F.col("rows").desc(), F.col("cpg")).limit(top)
    # Numbering the ``top`` rows left after the limit: a window over them alone.
    w = Window.orderBy(F.col("rows").desc(), F.col("cpg"))
    return top_rows.select(F.row_number().over(w).alias("rank"), "cpg", "rows", "chromosomes",
                           "significant_rows")


def sample_size_profile(clean: DataFrame) -> DataFrame:
    """Per trait of the cleaned table: rows, missing sample sizes, min, max and median."""
    return (clean.groupBy("cpg")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col("samplesize").isNull(), 1).otherwise(0)).cast("bigint").alias("missing"),
                 F.min("samplesize").alias("min_n"),
                 F.max("samplesize").alias("max_n"),
                 F.bround(F.median("samplesize"), 0).cast("bigint").alias("median_n")))
