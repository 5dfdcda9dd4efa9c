"""Independent signals, panel mismatch and colocalisation on small tables made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from locusfold import schemas
from locusfold.operators import ld as M
from locusfold.operators import results as R
from locusfold.operators import results

PAIRS = "i bigint, j bigint, r double"


def test_colocalisation_counts_a_variant_once(spark):
    def row(name, cpg, idx, pip):
        values = dict(file_name=name + "_susie.csv", cpg=cpg, snp="s", idx=idx, pip=pip)
        return tuple(values.get(c) for c in schemas.RESULT_FILES.fieldNames())
    rows = [row("a", "a", 1, 0.5), row("a", None, 1, 0.4), row("a", "a", 2, float("nan")), row("b", "b", 1, 0.5),
            row("b", "b", 2, 0.9), row("c", "c", 2, 0.5), row("d", "x", 1, 1.0)]
    found = {tuple(r) for r in R.colocalisation(spark.createDataFrame(rows, schemas.RESULT_FILES)).collect()}
    assert found == {("a", "b", 2, 0.25, 1), ("a", "c", 1, 0.0, 2), ("b", "c", 1, 0.45, 2)}


def test_half_sums_of_both_triangles(spark):
    ld = spark.createDataFrame([(1, 1, 1.0), (1, 2, 0.5), (2, 1, 0.25), (3, 2, 0.5)], PAIRS)
    assert {tuple(r) for r in M.upper_half_sums(ld).collect()} == {(1, 1, 1.0), (1, 2, 0.375), (2, 3, 0.25)}


def locus(seed: int, p: int = 25):
    """A made-up locus with a strong signal and one that it masks, and its correlations."""
    rng = np.random.default_rng(seed)
    R = np.exp(-np.abs(np.arange(p)[:, None] - np.arange(p)) / 6)
    z = R @ np.where(np.arange(p) == 5, 30, np.where(np.arange(p) == 9, -18, 0)) + np.linalg.cholesky(R) @ rng.normal(size=p)
    return z, R


def most_rows(node) -> int:
    """The most rows that any step of an executed plan gave."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return most_rows(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return most_rows(node.plan())
    rows, children = node.metrics().get("numOutputRows"), node.children()
    return max([rows.get().value() if rows.isDefined() else 0, *[most_rows(children.apply(k)) for k in range(children.size())]])


def test_modules_follow_long_chains(spark):
    # Trait k shares a variant with trait k + 1 in one long chain; "z" stands alone.
    rows = [(f"t{k:02}", i) for k in range(40) for i in (k, k + 1)] + [("z", 99), ("none", 5)]
    files = spark.createDataFrame([(f"{t}_susie.csv", t, i, None if t == "none" else "CS1") for t, i in rows], "file_name string, cpg string, idx bigint, cs_id string")
    whole = files.select(*[F.col(c) if c in files.columns else F.lit(None).alias(c) for c in schemas.RESULT_FILES.names])
    found = {r.cpg: r[1:] for r in results.trait_modules(whole).collect()}
    assert found == {**{f"t{k:02}": ("t00", 40, 41) for k in range(40)}, "z": ("z", 1, 1)}
