"""Fine-mapping queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import consistency, imputation, prediction, signals
from ..operators.harmonise import harmonise
from ..operators.single_effect import finemap_single_effect
from ..session import checkpoint_root, work_path
from .inputs import MATCHED_CTE, Inputs
from .jobs import export_solver_inputs_job


def finemap_l1(spark: SparkSession, root: str) -> DataFrame:
    """Closed-form single-effect inclusion probabilities per trait and variant."""
    return finemap_single_effect(Inputs(spark, root).matched, prior_variance=0.2)


FINEMAP_L1_SQL = "WITH " + MATCHED_CTE + r""",
dups AS (SELECT DISTINCT cpg FROM (SELECT cpg, idx FROM matched GROUP BY cpg, idx HAVING count(*) > 1) d),
rows_ AS (SELECT * FROM matched WHERE cpg NOT IN (SELECT cpg FROM dups)),
nt AS (
  SELECT cpg, round_even(median(samplesize), 0) AS n,
         bool_and(NOT isnan(Z) AND abs(Z) <> 'Infinity'::DOUBLE) AS fin
  FROM rows_ GROUP BY cpg HAVING round_even(median(samplesize), 0) IS NOT NULL),
sc AS (
  SELECT r.cpg, r.idx, nt.fin,
    CASE WHEN NOT isnan(Z) AND abs(Z) <> 'Infinity'::DOUBLE THEN
      0.5 * ln((1e0 / (n - 1)) / (0.2 + 1e0 / (n - 1)))
      + 0.5 * (power(sqrt(n - 1) * (Z * sqrt((n - 1) / (Z * Z + n - 2))) / (n - 1), 2) / (1e0 / (n - 1)))
        * 0.2 / (0.2 + 1e0 / (n - 1)) END AS lbf
  FROM rows_ r JOIN nt ON r.cpg = nt.cpg),
mx AS (SELECT cpg, max(lbf) AS m FROM sc GROUP BY cpg),
ex AS (SELECT sc.*, exp(sc.lbf - mx.m) AS e FROM sc JOIN mx ON sc.cpg = mx.cpg)
SELECT cpg, idx, CASE WHEN fin THEN e / sum(e) OVER (PARTITION BY cpg) END AS alpha, lbf FROM ex"""


def finemap_susie(spark: SparkSession, root: str) -> DataFrame:
    """Eight-effect fine-mapping results per harmonised variant."""
    from ..operators import finemap as FM
    t = Inputs(spark, root)
    matched = t.matched_checkpoint
    return FM.results_from_fit(FM.fit_susie(matched, t.ld, L=8), matched)


def finemap_effects(spark: SparkSession, root: str) -> DataFrame:
    """Per trait and effect of the eight-effect model: V, log Bayes factor, credible set."""
    from ..operators import finemap as FM
    t = Inputs(spark, root)
    return FM.effects_from_fit(FM.fit_susie(t.matched_checkpoint, t.ld, L=8))


def finemap_batched(spark: SparkSession, root: str) -> DataFrame:
    """Fine-mapping in batches of 25 neighbouring traits, with per-trait status."""
    from ..operators import finemap as FM
    from ..operators import locus as L
    t = Inputs(spark, root)
    fit = FM.fit_susie(t.matched_checkpoint, t.ld, L.genomic_batches(t.lead, 25), L=8)
    return fit.filter("row_kind IN ('variant', 'status')").select(
        "group_id", "cpg", "row_kind", "idx", "pip", "post_mean_beta", "post_sd_beta", "cs_id", "status")


def finemap_susie_checks(spark: SparkSession, root: str) -> DataFrame:
    """Credible sets of the eight-effect model on self-contained loci, for checks of the fit against planted signals."""
    from ..operators import finemap as FM
    from ..operators import ld as M
    t = Inputs(spark, root)
    return FM.credible_sets_from_fit(FM.fit_susie(t.locus_scores, M.upper_half_sums(t.locus_ld), L=8, pip_tol=1e-6))


def finemap_requested(spark: SparkSession, root: str) -> DataFrame:
    """Fine-mapping of the requested traits without a result file; the outcome of every requested id."""
    from .jobs import finemap_requested_job
    return finemap_requested_job(spark, root, work_path(spark, "requested"))


def independent_signals(spark: SparkSession, root: str) -> DataFrame:
    """Index variants of every locus after clumping correlated ones."""
    t = Inputs(spark, root)
    return signals.independent_signals(t.matched_checkpoint, t.ld)


def conditional_signals(spark: SparkSession, root: str) -> DataFrame:
    """Independent signals of every locus by stepwise conditional analysis."""
    t = Inputs(spark, root)
    return signals.conditional_signals(t.matched_checkpoint, t.ld)


def impute_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Estimated z-scores of the panel variants that a locus lacks."""
    t = Inputs(spark, root)
    return imputation.impute_zscores(t.matched_checkpoint, t.lead, t.panel, t.ld)


def prediction_weights(spark: SparkSession, root: str) -> DataFrame:
    """Joint weights that predict every trait from its variants over the whole genome."""
    t = Inputs(spark, root)
    checkpoint_root(spark)
    return prediction.prediction_weights(harmonise(t.clean, t.panel).checkpoint(), t.ld)


def trait_causality(spark: SparkSession, root: str) -> DataFrame:
    """Causal effects between traits, from the independent signals of one at which the other has an effect."""
    t = Inputs(spark, root)
    return prediction.trait_causality(t.matched_checkpoint, signals.independent_signals(t.matched_checkpoint, t.ld))


def export_solver_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Every trait's harmonised rows and correlation matrix, written as files for an external solver."""
    t, out = Inputs(spark, root), work_path(spark, "solver-inputs")
    return export_solver_inputs_job(t.matched_checkpoint, t.ld, out)


def panel_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per trait, variants whose z-score disagrees with the lead's through the panel's correlations."""
    t = Inputs(spark, root)
    return signals.panel_mismatch(t.matched_checkpoint, t.ld)


PANEL_MISMATCH_SQL = "WITH " + MATCHED_CTE + r""",
finite AS (SELECT cpg, idx, Z FROM matched WHERE NOT isnan(Z) AND abs(Z) <> 'Infinity'::DOUBLE),
top AS (SELECT cpg, idx AS lead_idx, Z AS lead_z FROM (
  SELECT *, row_number() OVER (PARTITION BY cpg ORDER BY abs(Z) DESC, idx, Z DESC) AS rn FROM finite) t WHERE rn = 1),
linked AS (
  SELECT f.cpg, CASE WHEN p.r * p.r = 1 THEN CASE WHEN f.Z = p.r * t.lead_z THEN 0e0 ELSE 'Infinity'::DOUBLE END
                     ELSE power(f.Z - p.r * t.lead_z, 2) / (1 - p.r * p.r) END AS t
  FROM finite f JOIN top t ON f.cpg = t.cpg AND f.idx <> t.lead_idx
  JOIN ld_pairs p ON p.i = least(f.idx, t.lead_idx) AND p.j = greatest(f.idx, t.lead_idx) AND p.r * p.r > 0.6)
SELECT t.cpg, t.lead_idx, count(l.t) AS linked, count(*) FILTER (WHERE l.t > 15.1367) AS outliers, max(l.t) AS max_t
FROM top t LEFT JOIN linked l ON t.cpg = l.cpg GROUP BY t.cpg, t.lead_idx"""


def panel_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per trait, how far its z-scores contradict the panel's correlations (0 to 1)."""
    t = Inputs(spark, root)
    return consistency.panel_consistency(t.matched_checkpoint, t.ld)


def region_finemap(spark: SparkSession, root: str) -> DataFrame:
    """Fine-mapping grouped by merged regions, cut into runs of at most 25 traits.

    Traits whose windows overlap read their shared correlation entries once;
    each row carries its region so results can be reviewed region by region.
    """
    from ..operators import finemap as FM
    from ..operators import locus as L
    t = Inputs(spark, root)
    matched = t.matched_checkpoint
    # One row per trait, used by the fit and by the join of region bounds:
    # saved once so the regions are not recomputed from the raw rows twice.
    batches = L.region_batches(t.lead, max_traits=25).checkpoint(eager=True)
    fit = FM.fit_susie(matched, t.ld, batches.select("cpg", "batch"), L=8)
    regions = batches.select("cpg", "chr", "region_start", "region_end")
    return (fit.filter("row_kind IN ('variant', 'status')")
            .join(regions, "cpg", "left")
            .select("group_id", "cpg", "chr", "region_start", "region_end", "row_kind", "idx", "pip",
                    "post_mean_beta", "post_sd_beta", "cs_id", "status"))


def finemap_status(spark: SparkSession, root: str) -> DataFrame:
    """Per harmonised trait: outcome of the eight-effect fit, iterations and convergence."""
    from ..operators import finemap as FM
    t = Inputs(spark, root)
    return FM.status_from_fit(FM.fit_susie(t.matched_checkpoint, t.ld, L=8)).drop("group_id")
