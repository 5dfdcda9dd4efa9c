"""Closed-form single-effect fine-mapping (one causal variant, fixed prior).

With a single effect and a fixed prior variance V the posterior inclusion
probability of each variant is a softmax of its log Bayes factor, so the
whole model is a few column expressions and one grouped aggregate per trait
(no iteration, no LD needed). z-scores are first shrunk for the sample size:
zt = z * sqrt((n-1) / (z^2 + n - 2)).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import variants as V

def finemap_single_effect(matched: DataFrame, prior_variance: float = 0.2) -> DataFrame:
    """(cpg, idx, alpha, lbf) for traits without a repeated idx and with a sample size.

    Every per-trait quantity (repeated idx, median sample size, softmax
    normaliser) is a window over the trait, so the matched rows are
    shuffled once by trait and every window reuses that partitioning. A
    trait's rows are its locus window, bounded by the window width.
    """
    by_trait = Window.partitionBy("cpg")
    by_variant = Window.partitionBy("cpg", "idx")
    finite = ~F.isnan("Z") & (F.abs("Z") != float("inf"))
    flagged = matched.select(
        "cpg", "idx", "Z",
        F.max(F.count(F.lit(1)).over(by_variant)).over(by_trait).alias("_max_rep"),
        F.bround(F.median("samplesize").over(by_trait), 0).alias("n"),
        F.bool_and(finite).over(by_trait).alias("_finite"))
    rows = flagged.filter((F.col("_max_rep") == 1) & F.col("n").isNotNull())
    z, n = F.col("Z"), F.col("n")
    zt = z * F.sqrt(V.ieee_divide(n - 1, z * z + n - 2))
    d = n - 1
    b = V.ieee_divide(F.sqrt(n - 1) * zt, d)
    s2 = V.ieee_divide(F.lit(1.0), d)
    v = F.lit(prior_variance)
    lbf = 0.5 * F.log(V.ieee_divide(s2, v + s2)) + 0.5 * V.ieee_divide(b * b, s2) * V.ieee_divide(v, v + s2)
    scored = rows.select("cpg", "idx", "_finite", F.when(finite, lbf).alias("lbf"))
    e = F.exp(F.col("lbf") - F.max("lbf").over(by_trait))
    return (scored.withColumn("_e", e)
            .select("cpg", "idx",
                    F.when(F.col("_finite"), F.col("_e") / F.sum("_e").over(by_trait)).alias("alpha"), "lbf"))
