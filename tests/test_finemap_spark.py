"""The grouped-map fit on Spark: statuses, agreement across paths and with the kernel."""

import os

import numpy as np
from locusfold.plans import finemapping
from locusfold.plans.inputs import Inputs


def test_effects_query_has_eight_effects_per_fitted_trait(spark, data_dir):
    eff = finemapping.finemap_effects(spark, os.path.join(data_dir, "sf0.001")).collect()
    per = {}
    for r in eff:
        per.setdefault(r.cpg, []).append(r.effect)
    assert per and all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 8 for v in per.values())


def test_status_query_reports_every_harmonised_trait(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    st = finemapping.finemap_status(spark, root).collect()
    t = Inputs(spark, root)
    traits = {r.cpg for r in t.matched.select("cpg").distinct().collect()}
    assert {r.cpg for r in st} == traits and len(st) == len(traits)
    assert all(r.status in ("SUCCESS", "DUPLICATE_IDX", "NO_LD") or r.status.startswith("FAILED") for r in st)


def _trait(cpg, p, seed, n=4000.0, z_scale=1.0):
    rng = np.random.default_rng(seed)
    idx = np.arange(100 * seed, 100 * seed + p, dtype=np.int64)
    pos = np.sort(rng.uniform(0, 1, p))
    R = np.exp(-np.abs(pos[:, None] - pos[None, :]) * 15)
    iu, ju = np.triu_indices(p)
    z = z_scale * (np.linalg.cholesky(R + 1e-9 * np.eye(p)) @ rng.standard_normal(p))
    z[p // 2] += 7.0
    return (cpg, idx, z, n, idx[iu], idx[ju], R[iu, ju])
