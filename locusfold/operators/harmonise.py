"""Allele harmonisation of study variants with the reference panel.

A study row (chr, pos, allele1, allele2) matches a panel row forward when
contig = chr, same pos, ref = allele2 and alt = allele1, and flipped when ref
= allele1 and alt = allele2. A row takes its forward matches if it has any,
else its flipped ones; flipped rows get their alleles exchanged, Z negated
and AF complemented. Text is compared exactly: no case folding and no
complement-strand matching.

Both match kinds come out of a single join on the order-free key
(chr, pos, least(allele1, allele2), greatest(allele1, allele2)), so the panel
is scanned and shuffled once. A flipped match is void exactly when the panel
lists the site in the other allele order too; that is a fact of the panel, where
a site has few rows, so no step gathers the study rows of a popular variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import variants as V

_VARIANT_KEY = ["chr", "pos", "allele1", "allele2"]


def _panel_keyed(panel: DataFrame) -> DataFrame:
    return panel.select(
        F.col("idx"), F.col("contig").alias("_p_contig"), F.col("pos").alias("_p_pos"),
        F.col("ref").alias("_p_ref"), F.col("alt").alias("_p_alt"),
        F.least("ref", "alt").alias("_p_lo"), F.greatest("ref", "alt").alias("_p_hi"))


def match_candidates(study: DataFrame, panel: DataFrame) -> DataFrame:
    """Study rows joined to every panel row with the same position and allele pair.

    Adds idx, ``_fwd`` (forward match), ``_flp`` (swapped-order match only) and
    ``_has_fwd`` (the study variant has some forward match).
    """
    s = study.withColumns({"_lo": F.least("allele1", "allele2"), "_hi": F.greatest("allele1", "allele2")})
    site = Window.partitionBy("_p_contig", "_p_pos", "_p_lo", "_p_hi")
    p = _panel_keyed(panel).withColumn("_both_orders", F.min("_p_ref").over(site) != F.max("_p_ref").over(site))
    joined = s.join(p, (s["chr"] == p["_p_contig"]) & (s["pos"] == p["_p_pos"])
                    & (s["_lo"] == p["_p_lo"]) & (s["_hi"] == p["_p_hi"]), "inner")
    fwd = (F.col("_p_ref") == F.col("allele2")) & (F.col("_p_alt") == F.col("allele1"))
    flp = (F.col("_p_ref") == F.col("allele1")) & (F.col("_p_alt") == F.col("allele2")) & ~fwd
    return (joined.withColumns({"_fwd": fwd, "_flp": flp})
            .filter(F.col("_fwd") | F.col("_flp"))
            .withColumn("_has_fwd", F.col("_fwd") | F.col("_both_orders")))


def _flip(df: DataFrame, complement_af: bool = True) -> DataFrame:
    """Exchange alleles, negate Z and complement AF on flipped rows, in one projection.

    All columns are set in one ``withColumns`` so both alleles are read
    before either is replaced.
    """
    f = F.col("flipped")
    new = {
        "allele1": F.when(f, F.col("allele2")).otherwise(F.col("allele1")),
        "allele2": F.when(f, F.col("allele1")).otherwise(F.col("allele2")),
        "Z": F.when(f, -F.col("Z")).otherwise(F.col("Z")),
    }
    if complement_af:
        new["AF"] = F.when(f, F.lit(1.0) - F.col("AF")).otherwise(F.col("AF"))
    return df.withColumns(new)


def harmonise(window: DataFrame, panel: DataFrame, af_source: str = "study") -> DataFrame:
    """Matched locus rows: one per (window row, matching panel row).

    ``af_source='panel'`` leaves AF as it is on flipped rows (use it when AF
    already refers to the panel's alleles).
    """
    cand = match_candidates(window, panel)
    kept = (cand.filter(F.col("_fwd") | ~F.col("_has_fwd"))
            .withColumn("flipped", ~F.col("_fwd")))
    if af_source not in ("study", "panel"):
        raise ValueError("af_source must be 'study' or 'panel'")
    return _flip(kept, complement_af=af_source == "study").select(*schemas.HARMONISED_COLUMNS)


def forward_matches(window: DataFrame, panel: DataFrame) -> DataFrame:
    """Window rows with a same-order panel match, one row per panel row."""
    p = _panel_keyed(panel)
    cond = ((window["chr"] == p["_p_contig"]) & (window["pos"] == p["_p_pos"])
            & (window["allele2"] == p["_p_ref"]) & (window["allele1"] == p["_p_alt"]))
    return (window.join(p, cond, "inner").withColumn("flipped", F.lit(False))
            .select(*schemas.HARMONISED_COLUMNS))


def unmatched_rows(window: DataFrame, panel: DataFrame) -> DataFrame:
    """Window rows without a forward panel match: the input of the swapped retry."""
    p = _panel_keyed(panel)
    cond = ((window["chr"] == p["_p_contig"]) & (window["pos"] == p["_p_pos"])
            & (window["allele2"] == p["_p_ref"]) & (window["allele1"] == p["_p_alt"]))
    return window.join(p, cond, "left_anti").select(*schemas.CLEAN_COLUMNS)


def flipped_matches(window: DataFrame, panel: DataFrame) -> DataFrame:
    """Rows without a forward match that match with alleles swapped, flipped."""
    rest = unmatched_rows(window, panel)
    p = _panel_keyed(panel)
    cond = ((rest["chr"] == p["_p_contig"]) & (rest["pos"] == p["_p_pos"])
            & (rest["allele1"] == p["_p_ref"]) & (rest["allele2"] == p["_p_alt"]))
    return (_flip(rest.join(p, cond, "inner").withColumn("flipped", F.lit(True)))
            .select(*schemas.HARMONISED_COLUMNS))


def classify_variants(study: DataFrame, panel: DataFrame) -> DataFrame:
    """Per distinct study variant key: forward_rows and flipped_rows panel matches."""
    keys = study.select(*_VARIANT_KEY).distinct()
    cand = match_candidates(keys, panel)
    per = (cand.groupBy(*_VARIANT_KEY)
           .agg(F.sum(F.when(F.col("_fwd"), 1).otherwise(0)).cast("bigint").alias("forward_rows"),
                F.sum(F.when(F.col("_flp"), 1).otherwise(0)).cast("bigint").alias("flipped_rows")))
    return keys.join(per, _VARIANT_KEY, "left").fillna(0, ["forward_rows", "flipped_rows"])


def match_report(window: DataFrame, panel: DataFrame) -> DataFrame:
    """Per trait: window rows, forward, flipped-only and unmatched rows, matched pairs.

    The window rows are read once: they are first counted per (trait,
    variant), the distinct variants of those counts are classified against
    the panel, and the per-trait totals weight each class by the counts.
    """
    per_variant = window.groupBy("cpg", *_VARIANT_KEY).agg(F.count(F.lit(1)).alias("_m"))
    cls = classify_variants(per_variant, panel)
    rows = per_variant.join(cls, _VARIANT_KEY, "left")
    fwd = F.col("forward_rows") > 0
    flp = ~fwd & (F.col("flipped_rows") > 0)

    def rows_if(c):
        return F.sum(F.when(c, F.col("_m")).otherwise(0)).cast("bigint")

    matched = F.when(fwd, F.col("forward_rows")).when(flp, F.col("flipped_rows")).otherwise(0)
    return (rows.groupBy("cpg")
            .agg(F.sum("_m").cast("bigint").alias("window_rows"),
                 rows_if(fwd).alias("forward"),
                 rows_if(flp).alias("flipped"),
                 rows_if(~fwd & ~flp).alias("unmatched"),
                 F.sum(matched * F.col("_m")).cast("bigint").alias("matched_rows")))


def match_rate_by_chr(clean: DataFrame, panel: DataFrame) -> DataFrame:
    """Per chromosome: distinct study variants matched forward, flipped or not at all."""
    cls = classify_variants(clean, panel)
    fwd = F.col("forward_rows") > 0
    flp = ~fwd & (F.col("flipped_rows") > 0)
    return (cls.groupBy("chr")
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.sum(F.when(fwd, 1).otherwise(0)).cast("bigint").alias("forward"),
                 F.sum(F.when(flp, 1).otherwise(0)).cast("bigint").alias("flipped"),
                 F.sum(F.when(~fwd & ~flp, 1).otherwise(0)).cast("bigint").alias("unmatched")))


def allele_mismatch_sites(clean: DataFrame, panel: DataFrame) -> DataFrame:
    """Study variants at a panel position whose alleles match in neither order.

    ``complement`` tells whether the complement-strand alleles would match.
    """
    keys = clean.select(*_VARIANT_KEY).distinct()
    p = panel.select(F.col("contig").alias("_p_contig"), F.col("pos").alias("_p_pos"),
                     F.col("ref").alias("_p_ref"), F.col("alt").alias("_p_alt"))
    j = keys.join(p, (keys["chr"] == p["_p_contig"]) & (keys["pos"] == p["_p_pos"]))
    ref, alt = F.col("_p_ref"), F.col("_p_alt")
    a1, a2 = F.col("allele1"), F.col("allele2")
    c1, c2 = V.complement_alleles("allele1"), V.complement_alleles("allele2")
    per = (j.groupBy(*_VARIANT_KEY)
           .agg(F.count(F.lit(1)).alias("panel_alleles"),
                F.bool_or(((ref == a2) & (alt == a1)) | ((ref == a1) & (alt == a2))).alias("_any"),
                F.bool_or(((ref == c2) & (alt == c1)) | ((ref == c1) & (alt == c2))).alias("complement")))
    return per.filter(~F.col("_any")).select(*_VARIANT_KEY, "panel_alleles", "complement")


def panel_subset(matched: DataFrame, panel: DataFrame) -> DataFrame:
    """Panel rows reached by some trait's matched rows, with the number of traits."""
    reach = matched.groupBy("idx").agg(F.count_distinct("cpg").alias("traits"))
    return panel.join(reach, "idx", "inner").select("idx", "contig", "pos", "ref", "alt", "traits")


def panel_both_orders(panel: DataFrame) -> DataFrame:
    """Pairs of panel rows at one site with the same two alleles in both orders."""
    a = panel.alias("a")
    b = panel.alias("b")
    cond = ((F.col("a.contig") == F.col("b.contig")) & (F.col("a.pos") == F.col("b.pos"))
            & (F.col("a.ref") == F.col("b.alt")) & (F.col("a.alt") == F.col("b.ref"))
            & (F.col("a.idx") < F.col("b.idx")))
    return a.join(b, cond).select(
        F.col("a.contig").alias("contig"), F.col("a.pos").alias("pos"),
        F.col("a.idx").alias("idx_a"), F.col("b.idx").alias("idx_b"),
        F.col("a.ref").alias("ref_a"), F.col("a.alt").alias("alt_a"))


def trait_n(matched: DataFrame) -> DataFrame:
    """Per trait: sample size N = median over matched rows, halves rounded to even."""
    return (matched.groupBy("cpg")
            .agg(F.bround(F.median("samplesize"), 0).cast("bigint").alias("n"),
                 F.count(F.lit(1)).alias("rows")))


def duplicate_idx(matched: DataFrame) -> DataFrame:
    """(cpg, idx) reached by two or more matched rows."""
    return (matched.groupBy("cpg", "idx")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col("flipped"), 1).otherwise(0)).cast("bigint").alias("flipped_rows"))
            .filter(F.col("rows") >= 2))


def prep_status(requested: DataFrame, significance: DataFrame, lead: DataFrame,
                matched: DataFrame) -> DataFrame:
    """Per requested id, the first that applies of NO_DATA, NOT_SIGNIFICANT,
    NO_WINDOW, NO_MATCH, DUPLICATE_IDX, else READY.

    ``significance`` has one row per trait with rows (cpg, significant), as
    made by ``clean.significance_by_trait`` or ``clean.trait_profile``.
    """
    sig = significance.filter(F.col("cpg").isNotNull()).select("cpg", F.col("significant").alias("_sig"))
    has_lead = lead.select("cpg").distinct().withColumn("_lead", F.lit(True))
    # One pass over the matched rows gives both facts: the trait has a match,
    # and whether some panel index is reached twice.
    per_trait = (matched.groupBy("cpg", "idx").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("cpg").agg((F.max("_n") > 1).alias("_dup")))
    j = (requested.join(sig, "cpg", "left").join(has_lead, "cpg", "left")
         .join(per_trait, "cpg", "left"))
    status = (F.when(F.col("_sig").isNull(), "NO_DATA")
               .when(~F.col("_sig"), "NOT_SIGNIFICANT")
               .when(F.col("_lead").isNull(), "NO_WINDOW")
               .when(F.col("_dup").isNull(), "NO_MATCH")
               .when(F.col("_dup"), "DUPLICATE_IDX")
               .otherwise("READY"))
    return j.select("cpg", status.alias("status"))


def resolve_duplicates(matched: DataFrame, policy: str = "fail") -> DataFrame:
    """What to do when two matched rows of a trait reach one panel index.

    ``'fail'`` keeps the rows as they are (the fit then gives the trait the
    status DUPLICATE_IDX), and so does ``'repeat'`` (the fit then takes the variant
    once and shares its probability among its rows); ``'keep_first'`` keeps one row per (cpg, idx):
    the forward match before a flipped one, then the smallest p-value, then
    the least id. The window runs over locus rows, bounded by the window width.
    """
    if policy in ("fail", "repeat"):
        return matched
    if policy != "keep_first":
        raise ValueError("policy must be 'fail', 'repeat' or 'keep_first'")
    order = Window.partitionBy("cpg", "idx").orderBy(
        F.col("flipped").asc(), F.col("pval").asc_nulls_last(), F.col("snp"), F.col("beta_a1"))
    return (matched.withColumn("_rn", F.row_number().over(order))
            .filter(F.col("_rn") == 1).drop("_rn"))
