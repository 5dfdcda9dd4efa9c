"""Joint weights, effects between traits and solver files, on small tables made up for the tests."""

import csv
import math
import tempfile

import numpy as np
import pytest

from locusfold.operators import prediction as P
from locusfold.sources.solver_files import export_solver_inputs


def matrix(seed, p=60):
    """Correlations in three segments, the middle one a single variant."""
    R = np.exp(-np.abs(np.arange(p)[:, None] - np.arange(p)) / 4)
    R[np.abs(np.arange(p)[:, None] - np.arange(p)) > 9] = 0
    R[:30, 30:] = R[30:, :30] = R[:31, 31:] = R[31:, :31] = 0
    return R


def upper(spark, R, idx):
    return spark.createDataFrame([(int(idx[a]), int(idx[b]), float(R[a, b])) for a, b in zip(*np.triu_indices(len(R))) if R[a, b]],
                                 "i bigint, j bigint, r double")


@pytest.mark.parametrize("partitions", [1, 5])
def test_segments(spark, partitions):
    idx = np.arange(60) * 2
    found = {r.idx: r.segment for r in P.ld_segments(upper(spark, matrix(1), idx), partitions).collect()}
    assert [found[i] for i in idx.tolist()] == [1] * 30 + [2] + [3] * 29


@pytest.mark.parametrize("dense", [2000, 5])
def test_joint_weights_solve_the_whole_system(spark, monkeypatch, dense):
    monkeypatch.setattr(P, "DENSE", dense)
    R, idx = matrix(1), np.arange(60) * 2
    z = np.random.default_rng(3).normal(size=60) * 5
    own = [k for k in range(60) if k % 7]
    rows = [("a", int(idx[k]), float(z[k]), 400) for k in own] + [("a", 999, 3.0, 400), ("a", 0, 1.0, None), ("b", 0, 2.0, None), ("c", 4, 2.0, 100)]
    found = P.prediction_weights(spark.createDataFrame(rows, "cpg string, idx bigint, Z double, samplesize bigint"), upper(spark, R, idx)).collect()
    weights = {(r.cpg, r.idx): (r.effect, r.weight) for r in found}
    own = [0, *own]
    z[0] = 1.0
    expected = np.linalg.solve(0.9 * R[np.ix_(own, own)] + 0.1 * np.eye(len(own)), z[own] / 20)
    assert len(found) == len(own) + 2 and weights["a", 999] == (0.15, 0.15) and weights["c", 4] == pytest.approx((0.2, 0.2))
    assert np.allclose([weights["a", int(idx[k])][1] for k in own], expected, atol=1e-8)


def test_effects_between_traits(spark):
    rows = [("a", 1, 10.0, 0.1), ("a", 1, -10.0, 0.3), ("a", 2, -8.0, 0.1), ("a", 3, 1.0, 0.1), ("b", 1, 4.0, 0.2), ("b", 2, -3.0, 0.1), ("b", 9, 7.0, 0.1),
            ("c", 2, float("inf"), 0.1), ("c", 1, 5.0, 0.0), ("d", 7, 0.0, 0.1), ("a", 7, 3.0, 0.1)]
    signals = spark.createDataFrame([("a", 1), ("a", 2), ("b", 9), ("d", 7)], "cpg string, idx bigint")
    found = P.trait_causality(spark.createDataFrame(rows, "cpg string, idx bigint, Z double, se double"), signals).collect()
    assert [(r.exposure, r.outcome, r.instruments) for r in found] == [("a", "b", 2)]
    # The effects of a are 1.0 and -0.8, those of b 0.8 (se 0.2) and -0.3 (se 0.1).
    xx = 1 / 0.04 + 0.64 / 0.01
    assert found[0].effect == pytest.approx((0.8 / 0.04 + 0.24 / 0.01) / xx) and found[0].se == pytest.approx(1 / math.sqrt(xx))


def test_solver_files(spark):
    rows = [("x", 5, 1.5, 10, "s5"), ("x", 3, float("inf"), None, 's"3'), ("x", 9, -2.0, 30, "s9"), ("twice", 3, 1.0, 1, "a"), ("twice", 3, 1.0, 1, "b")]
    ld = spark.createDataFrame([(3, 3, 1.0), (5, 5, 1.0), (3, 5, 0.25), (5, 9, -0.1)], "i bigint, j bigint, r double")
    folder = tempfile.mkdtemp(prefix="run-") + "/files"
    found = export_solver_inputs(spark.createDataFrame(rows, "cpg string, idx bigint, Z double, samplesize bigint, snp string"), ld, folder).collect()
    expected = [[1.0, 0.25, 0.0], [0.25, 1.0, -0.1], [0.0, -0.1, 0.0]]
    assert [(r.row, r.idx, r.samplesize, r.ld) for r in sorted(found, key=lambda r: r.row)] == [
        (1, 3, None, expected[0]), (2, 5, 10, expected[1]), (3, 9, 30, expected[2])]
    with open(f"{folder}/x.csv", newline="") as file:
        written = list(csv.DictReader(file))
    assert [(r["idx"], r["snp"]) for r in written] == [("3", 's"3'), ("5", "s5"), ("9", "s9")]
    with open(f"{folder}/x_LD.txt") as file:
        assert [[float(v) for v in line.split(",")] for line in file] == expected
