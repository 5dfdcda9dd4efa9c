"""Properties of the sum-of-single-effects kernel and its agreement with the closed form."""

import numpy as np
import pytest

from locusfold.operators import susie as S


def _locus(p, seed, effects=((1 / 3, 0.08),), n=5000):
    rng = np.random.default_rng(seed)
    pos = np.sort(rng.uniform(0, 1, p))
    R = np.exp(-np.abs(pos[:, None] - pos[None, :]) * 20)
    b = np.zeros(p)
    for frac, size in effects:
        b[int(frac * p)] = size
    z = np.sqrt(n) * (R @ b) + np.linalg.cholesky(R + 1e-9 * np.eye(p)) @ rng.standard_normal(p)
    return z, R, n


def test_alpha_rows_sum_to_one_and_pip_in_range():
    z, R, n = _locus(60, 1)
    fit = S.susie_rss(z, R, n)
    assert np.allclose(fit.alpha.sum(axis=1), 1.0)
    pip = fit.pip()
    assert np.all((pip >= 0) & (pip <= 1))


def test_elbo_never_decreases():
    z, R, n = _locus(80, 2, effects=((0.3, 0.07), (0.7, -0.06)))
    fit = S.susie_rss(z, R, n)
    assert np.all(np.diff(fit.elbo) >= -1e-6)


def test_planted_signals_are_recovered():
    z, R, n = _locus(200, 3, effects=((0.25, 0.1), (0.75, -0.1)))
    fit = S.susie_rss(z, R, n)
    top = set(np.argsort(-fit.pip())[:6])
    assert {50, 150} <= top
    assert len(S.credible_sets(fit, R)) >= 2


def test_permuting_variants_permutes_the_output():
    z, R, n = _locus(40, 4)
    perm = np.random.default_rng(0).permutation(40)
    a = S.susie_rss(z, R, n).pip()
    b = S.susie_rss(z[perm], R[np.ix_(perm, perm)], n).pip()
    assert np.allclose(a[perm], b, atol=1e-6)


def test_sign_flip_of_a_variant_leaves_pips_unchanged():
    z, R, n = _locus(40, 5)
    D = np.ones(40)
    D[7] = -1
    a = S.susie_rss(z, R, n).pip()
    b = S.susie_rss(z * D, R * np.outer(D, D), n).pip()
    assert np.allclose(a, b, atol=1e-6)


def test_null_z_gives_no_credible_set():
    R = np.eye(10)
    fit = S.susie_rss(np.zeros(10), R, 1000)
    assert S.credible_sets(fit, R) == []
    assert np.allclose(fit.pip(), 0.0)


def test_one_effect_with_fixed_prior_is_the_closed_form_softmax():
    z, R, n = _locus(30, 6)
    fit = S.susie_rss(z, R, n, L=1, estimate_prior_variance=False, prior_variance=0.2, max_iter=1)
    zt = S.shrink_z(z, n)
    d = n - 1
    b = np.sqrt(n - 1) * zt / d
    s2 = 1 / d
    lbf = 0.5 * np.log(s2 / (0.2 + s2)) + 0.5 * (b * b / s2) * 0.2 / (0.2 + s2)
    alpha = np.exp(lbf - lbf.max()) / np.exp(lbf - lbf.max()).sum()
    assert np.allclose(fit.alpha[0], alpha, atol=1e-12)


def test_bad_inputs_raise():
    with pytest.raises(ValueError):
        S.susie_rss(np.array([np.inf, 1.0]), np.eye(2), 100)
    with pytest.raises(ValueError):
        S.susie_rss(np.array([1.0, 1.0]), np.eye(2), None)


def test_cs_labels_join_sets_in_order():
    sets = [S.CredibleSet(0, np.array([0, 1]), 0.96, 0.9), S.CredibleSet(1, np.array([1]), 0.99, 1.0)]
    assert S.cs_labels(sets, 3) == ["CS1", "CS1;CS2", None]


@pytest.mark.parametrize("seed", range(6))
def test_prior_variance_search_matches_a_dense_scan(seed):
    rng = np.random.default_rng(seed)
    p = int(rng.integers(5, 120))
    d = 5000.0
    betahat = rng.standard_normal(p) * rng.choice([0.001, 0.01, 0.05]) + (rng.random(p) < 0.05) * 0.08
    shat2 = 1.0 / d
    log_prior = -np.log(p)
    scan = np.arange(-30.0, 15.0, 0.001)
    vals = S._lbf_model_grid(betahat ** 2 / shat2, shat2, log_prior, scan)
    best = float(vals.max())
    for previous in (0.0, 0.2, 1e-6):
        v, f = S._optimise_prior_variance(betahat, shat2, log_prior, previous)
        if best <= 0:
            assert v == 0.0
        else:
            # The search refines to a log-scale step of 0.005.
            assert f >= best - 1e-4
            assert np.isclose(np.log(v), scan[int(vals.argmax())], atol=0.01)


def test_prior_variance_of_one_variant_is_the_closed_form_optimum():
    # One variant: the log Bayes factor peaks at V = shat2 * (z^2 - 1).
    shat2, betahat = 1e-4, np.array([0.05])
    v, f = S._optimise_prior_variance(betahat, shat2, 0.0)
    expected = shat2 * (betahat[0] ** 2 / shat2 - 1.0)
    assert np.isclose(v, expected, rtol=0.01)
    assert f > 0


def test_fit_goes_on_until_the_bound_stops_rising():
    z, R, n = _locus(60, 3, effects=((0.3, 0.08), (0.6, -0.05)))
    fit = S.susie_rss(z, R, n)
    assert fit.converged and fit.elbo[-1] - fit.elbo[-2] < S.DEFAULT_TOL
    assert all(b >= a - 1e-6 for a, b in zip(fit.elbo, fit.elbo[1:]))


def _plain_fit(z, R, n, L):
    """The model written out plainly: prior variances by ternary search around the best of a grid."""
    p, scale = len(z), n - 1.0
    xty = np.sqrt(scale) * z * np.sqrt((n - 1) / (z * z + n - 2))
    alpha, b, V, last = np.full((L, p), 1 / p), np.zeros((L, p)), np.zeros(L), np.zeros(p)
    while True:
        for k in range(L):
            r = xty - scale * R @ (b.sum(axis=0) - b[k])

            def factors(log_v):
                v = np.exp(log_v)
                return -0.5 * np.log1p(v * scale) + 0.5 * r * r / scale * v / (v + 1 / scale)

            def evidence(log_v):
                return np.log(np.mean(np.exp(factors(log_v) - factors(log_v).max()))) + factors(log_v).max()
            grid = np.arange(-30, 15, 0.5)
            best = grid[np.argmax([evidence(g) for g in grid])]
            low, high = best - 0.5, best + 0.5
            for _ in range(80):
                a, c = low + (high - low) / 3, high - (high - low) / 3
                low, high = (a, high) if evidence(a) < evidence(c) else (low, c)
            V[k] = np.exp(low) if evidence(low) > 0 else 0
            w = np.exp(factors(low) - factors(low).max()) if V[k] else np.ones(p)
            alpha[k] = w / w.sum()
            b[k] = alpha[k] * r / (scale + 1 / V[k]) if V[k] else 0
        pip = 1 - np.prod(1 - alpha[V > 0], axis=0)
        if np.max(np.abs(pip - last)) < 1e-6:
            return pip, V
        last = pip


def test_fit_equals_the_plainly_written_model():
    rng = np.random.default_rng(5)
    for signals in ([], [3], [3, 17]):
        x = rng.normal(size=(500, 25)).cumsum(axis=1) * 0.4 + rng.normal(size=(500, 25))
        R = np.corrcoef(x.T)
        z = R[:, signals].sum(axis=1) * 7 + np.linalg.cholesky(R) @ rng.normal(size=25)
        fit = S.susie_rss(z, R, 5000, L=8, pip_tol=1e-6)
        pip, V = _plain_fit(z, R, 5000, 8)
        assert np.allclose(fit.pip(), pip, atol=1e-4)
        assert np.allclose(fit.prior_variance, V, rtol=1e-2, atol=1e-8)


def test_effects_that_pull_against_each_other_do_not_creep_for_thousands_of_passes():
    # Made-up z-scores that differ more than variants correlated this strongly allow.
    R = 0.9997 ** np.abs(np.subtract.outer(np.arange(3), np.arange(3)))
    z = np.array([8.0, 7.0, 3.0])
    fit = S.susie_rss(z, R, 5000)
    assert fit.converged and fit.iterations < 1200
    assert np.all(np.diff(fit.elbo) >= -1e-6)
    together = S.susie_many([(z, R, 5000)] * 2, L=3)
    assert all(f.converged and np.isclose(f.elbo[-1], fit.elbo[-1], atol=0.01) for f in together)


def test_effects_whose_joint_optimum_has_other_signs_do_not_creep_towards_it():
    # Made-up z-scores that differ more than variants correlated this strongly allow.
    R = 0.99997 ** np.abs(np.subtract.outer(np.arange(3), np.arange(3)))
    z = np.array([-9.0, -6.0, -6.0])
    fit = S.susie_rss(z, R, 5000, max_iter=2500)
    assert fit.converged and fit.iterations < 1200
    assert np.all(np.diff(fit.elbo) >= -1e-6)
    together, = S.susie_many([(z, R, 5000)], L=3)
    assert together.iterations == fit.iterations and np.isclose(together.elbo[-1], fit.elbo[-1], atol=0.01)


def test_loci_fit_together_equal_those_fit_alone():
    loci = [_locus(p, p, effects) for p, effects in ((8, ((0.4, 0.08),)), (40, ((0.3, 0.07), (0.7, -0.06))), (25, ()), (60, ((0.5, 0.1),)))]
    loci.append((np.zeros(10), np.eye(10), 1000))
    for (z, R, n), found in zip(loci, S.susie_many(loci)):
        alone = S.susie_rss(z, R, n)
        assert found.iterations == alone.iterations
        assert np.allclose(found.pip(), alone.pip(), atol=1e-8)
        assert np.allclose(found.prior_variance, alone.prior_variance, rtol=1e-6)
        assert np.allclose(found.posterior_mean(), alone.posterior_mean(), atol=1e-8)
