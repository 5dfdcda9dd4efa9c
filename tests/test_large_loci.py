"""Loci beyond one worker, shared variants, tiles, and z-scores that contradict the correlations."""

import os
import tempfile

import numpy as np
import pytest

from locusfold.operators import consistency as C
from locusfold.operators import ld as M
from locusfold.operators import locus as L
from locusfold.operators import susie as S
from locusfold.operators.large_locus import TiledMatrix
from locusfold.plans import jobs
from locusfold.plans.inputs import Inputs


def locus(p, seed, first=0, n=5000):
    """A made-up locus with two signals: variants (with gaps), z-scores and correlations that end at some distance."""
    rng = np.random.default_rng(seed)
    idx = first + np.cumsum(rng.integers(1, 4, p))
    R = np.maximum(1 - np.abs(np.arange(p)[:, None] - np.arange(p)) / 12, 0)
    z = np.sqrt(n) * (0.12 * R[p // 4] - 0.1 * R[3 * p // 4]) + np.linalg.cholesky(R + 1e-9 * np.eye(p)) @ rng.standard_normal(p)
    return idx, z, R, n


def tables(spark, *traits):
    """Harmonised rows and upper-triangle entries of (cpg, idx, z, R, n)."""
    rows = [(cpg, int(i), float(v), int(n)) for cpg, idx, z, _, n in traits for i, v in zip(idx, z)]
    entries = [(int(idx[a]), int(idx[b]), float(R[a, b])) for _, idx, _, R, _ in traits for a, b in zip(*np.triu_indices(len(idx))) if R[a, b]]
    return (spark.createDataFrame(rows, "cpg string, idx bigint, Z double, samplesize bigint"),
            spark.createDataFrame(entries, "i bigint, j bigint, r double"))


def fitted(fit):
    return {(r.cpg, r.row_kind, r.idx, r.effect): (r.pip, r.post_mean_beta, r.post_sd_beta, r.cs_id, r.cs, r.purity, r.status) for r in fit.collect()}


def same(a, b):
    assert a.keys() == b.keys()
    for key, values in a.items():
        for x, y in zip(values, b[key]):
            assert x == y or x == pytest.approx(y, rel=1e-6, abs=1e-12), key


def test_spread_matrix_multiplies_like_a_dense_one(spark):
    idx, z, R, n = locus(70, 1)
    _, ld = tables(spark, ("a", idx, z, R, n), ("other", *locus(20, 2, first=idx[-1])))
    ld = ld.filter(f"i <> {idx[5]} OR j <> {idx[5]}")  # a variant without a stored diagonal
    for given in (ld, M.tiles(ld, 16)):
        matrix, x = TiledMatrix(given, idx, 16), np.random.default_rng(3).normal(size=70)
        assert np.allclose(matrix @ x, R @ x) and not (matrix @ np.zeros(70)).any()
        near, far = np.arange(3, 8), np.array([1, 2, 60])
        assert matrix.least_correlation(near) == pytest.approx(R[3, 7]) and matrix.least_correlation(far) == 0
        matrix.close()


@pytest.mark.parametrize("seed", range(40))
def test_every_fit_ends(seed):
    # Made-up contradictions: correlations cut off at 0.3 or from too few people, and unrelated z-scores.
    rng = np.random.default_rng(seed)
    p = int(rng.integers(3, 60))
    if seed % 2:
        R = np.corrcoef(rng.normal(size=(max(3, p // 3), p)).T)
    else:
        R = np.exp(-np.abs(np.arange(p)[:, None] - np.arange(p)) / 5)
        R[R < 0.3] = 0
    try:
        assert S.susie_rss(rng.normal(size=p) * 10, R, 5000).converged
    except S.Contradiction:
        assert np.linalg.eigvalsh(R)[0] < 1e-3


def test_mismatch_against_a_dense_scan(spark):
    for seed, flipped in ((1, 0), (2, 3), (3, 15)):
        idx, z, R, n = locus(30, seed)
        z[:flipped] *= -1
        t = S.shrink_z(z, n)
        scan = np.linspace(0.001, 1, 4001)
        losses = []
        for s in scan:
            cov = (1 - s) * R + s * np.eye(30)
            losses.append(np.linalg.slogdet(cov)[1] + t @ np.linalg.solve(cov, t))
        assert C.mismatch(t, R) == pytest.approx(scan[int(np.argmin(losses))], abs=3e-4)
    assert C.mismatch(t, np.eye(30)) is None


def test_tiles_hold_the_matrix_and_serve_loci(spark, data_dir):
    t = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    tiled = jobs.ld_tiles_job(spark, t.path("ld_pairs"), tempfile.mkdtemp(prefix="run-") + "/tiles")
    cells = {}
    for r in tiled.collect():
        assert len(r["values"]) == M.TILE_SIDE ** 2
        cells.update({(r.block_row * 128 + k // 128, r.block_col * 128 + k % 128): v for k, v in enumerate(r["values"]) if v})
    stored = {(r.i, r.j): r.r for r in t.ld.collect() if r.r}
    assert cells == {**stored, **{(j, i): r for (i, j), r in stored.items()}}
    members = M.members(t.matched_checkpoint)
    expected = M.symmetric_submatrix(members, t.ld)
    found = M.symmetric_submatrix(members, tiled)
    assert expected.count() == found.count() > 0 and expected.exceptAll(found).isEmpty()


def test_matrix_rows_travel_once_and_whole(spark):
    idx, z, R, n = locus(30, 11)
    _, ld = tables(spark, ("a", idx, z, R, n))
    members = spark.createDataFrame([(cpg, int(i)) for cpg, own in (("a", idx[::2]), ("b", idx[5:9])) for i in own] + [("b", 999)], "cpg string, idx bigint")
    expected = {(r.cpg, r.i, r.j): r.r for r in M.submatrix(members, ld).collect()}
    for given in (ld, M.tiles(ld)):
        rows = C.matrix_rows(members, given).toPandas()
        assert len(rows) == 15 + 4
        found = {}
        for cpg, own in rows.groupby("_key"):
            variants = np.sort([r.idx for r in members.collect() if r.cpg == cpg])
            i, j, r = C.unpacked(own)
            inside, a, b = C.places(variants, i, j)
            found.update({(cpg, variants[x], variants[y]): v for x, y, v in zip(a, b, r[inside])})
        assert found == expected


def test_invalid_loci(spark):
    clean = spark.createDataFrame([("a", "chr1:5:SNP", "1", 5), ("a", "chr1:0:SNP", "1", 0), ("b", "chr1:0:SNP", "1", 0), ("b", "chrMT:16570:SNP", "MT", 16570),
                                   ("c", "chr77:1:SNP", "77", 1), ("d", "chrMT:16569:SNP", "MT", 16569)], "cpg string, snp string, chr string, pos bigint")
    found = {tuple(r) for r in L.invalid_loci(clean).collect()}
    assert found == {("1", 249250621, 2, 1, 2), ("MT", 16569, 2, 1, 1), ("77", None, 1, 1, 1)}
    assert {tuple(r) for r in L.invalid_traits(clean).collect()} == {
        ("a", "INVALID_LOCUS", "chr1:0:SNP"), ("b", "INVALID_LOCUS", "chr1:0:SNP"), ("c", "INVALID_LOCUS", "chr77:1:SNP")}
