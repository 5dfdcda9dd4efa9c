"""Sum-of-single-effects regression on summary statistics (numpy kernel).

Iterative Bayesian stepwise selection (Wang et al. 2020, JRSS-B 82:1273) in
the summary-statistics form of Zou et al. 2022 (PLoS Genet 18:e1010299):
with z-scores z, correlation matrix R and sample size n, use
XtX = (n-1) R, Xty = sqrt(n-1) * zt with zt = z * sqrt((n-1) / (z^2 + n - 2)),
yty = n - 1 and residual variance 1. Each of L single effects is refit in
turn against the residual of the others; each effect's prior variance is
estimated by maximising its log Bayes factor (set to 0 when that does not
beat the null). Iteration stops when the evidence lower bound rises by less
than ``tol``, or with ``pip_tol`` when a pass moves no inclusion probability
by that much.

This module is the per-trait kernel run inside Spark grouped-map tasks; it
takes one trait's arrays and returns its posterior summaries.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from itertools import count

import numpy as np

# Model defaults: effects, scaled prior variance, convergence tolerance,
# credible-set coverage and minimum purity (smallest absolute
# correlation inside a set), and the prior-variance floor for "active".
DEFAULT_L = 8
DEFAULT_PRIOR_VARIANCE = 0.2
DEFAULT_TOL = 1e-3
DEFAULT_COVERAGE = 0.95
DEFAULT_MIN_ABS_CORR = 0.5
PRIOR_TOL = 1e-9
SEARCHED_PASSES = 30
# Fits that creep on for so many passes get all effect sizes at once from then on.
SLOW_PASSES = 1000
# So many loci, with matrices of so many cells, are fit in common arrays.
LOCI_TOGETHER = 256
CELLS_TOGETHER = 300_000
# After so many passes, and each time their number has doubled, the loci left are put together anew.
SHARED_PASSES = 16
# Correlations are stored at single precision.
PRECISION = float(np.finfo(np.float32).eps)
# Effects on their way to explain this many times the trait's variance fit z-scores that the matrix rules out.
MOST_EXPLAINED = 1000


class Contradiction(ValueError):
    """The z-scores cannot come from the correlations, and no effects fit them best."""


@dataclass
class SusieFit:
    alpha: np.ndarray            # L x p posterior inclusion of each effect
    mu: np.ndarray               # L x p posterior mean given inclusion
    mu2: np.ndarray              # L x p posterior second moment given inclusion
    prior_variance: np.ndarray   # L
    lbf: np.ndarray              # L, log Bayes factor of each effect
    elbo: list = field(default_factory=list)
    converged: bool = False

    @property
    def iterations(self) -> int:
        return len(self.elbo)

    def pip(self, prior_tol: float = PRIOR_TOL) -> np.ndarray:
        active = self.prior_variance > prior_tol
        if not active.any():
            return np.zeros(self.alpha.shape[1])
        return 1.0 - np.prod(1.0 - self.alpha[active], axis=0)

    def shared(self, copies: np.ndarray) -> SusieFit:
        """The fit for each of ``copies`` equal rows of every variant, which share its probability."""
        return replace(self, alpha=self.alpha / copies)

    def posterior_mean(self) -> np.ndarray:
        return (self.alpha * self.mu).sum(axis=0)

    def posterior_sd(self) -> np.ndarray:
        mean = self.posterior_mean()
        second = (self.alpha * self.mu2).sum(axis=0)
        return np.sqrt(np.maximum(second - mean * mean, 0.0))


def shrink_z(z: np.ndarray, n: float) -> np.ndarray:
    """Sample-size adjustment of z-scores: z * sqrt((n-1) / (z^2 + n - 2))."""
    return np.where(z == 0, 0.0, z * np.sqrt((n - 1.0) / np.maximum(z * z + n - 2.0, np.finfo(float).tiny)))


def _log_bf(betahat, shat2, v):
    """Per-variant log Bayes factor of a single effect with prior variance v."""
    return 0.5 * np.log(shat2 / (v + shat2)) + betahat * betahat * (0.5 / shat2 * (v / (v + shat2)))


def _lbf_model_grid(z2, shat2, log_prior, log_v):
    """Effect log Bayes factor at every prior variance exp(log_v), in one array operation.

    ``z2`` is (betahat / shat)^2 per variant; ``shat2`` and ``log_prior`` are
    per-variant arrays or scalars when equal for every variant.
    """
    v = np.exp(log_v)[:, None]
    x = 0.5 * np.log(shat2 / (v + shat2)) + (0.5 * z2) * (v / (v + shat2)) + log_prior
    m = x.max(axis=1, keepdims=True)
    return (m + np.log(np.exp(x - m).sum(axis=1, keepdims=True)))[:, 0]


def _grid_max(z2, shat2, log_prior, grid):
    """Place, log V and value of the best grid point; inside the grid, those of the parabola through it."""
    vals = _lbf_model_grid(z2, shat2, log_prior, grid)
    k = int(vals.argmax())
    if 0 < k < len(grid) - 1:
        slope, bend = (vals[k + 1] - vals[k - 1]) / 2, vals[k + 1] - 2 * vals[k] + vals[k - 1]
        if bend < 0:
            return k, grid[k] - slope / bend * (grid[1] - grid[0]), float(vals[k] - slope * slope / (2 * bend))
    return k, grid[k], float(vals[k])


LOG_V_MIN, LOG_V_MAX = -30.0, 15.0
_COARSE_GRID = np.arange(LOG_V_MIN, LOG_V_MAX + 1e-9, 1.0)
_LOCAL_STEPS = np.arange(-1.0, 1.0 + 1e-9, 0.05)
_FINE_STEPS = np.arange(-0.05, 0.05 + 1e-9, 0.005)
_SHRINKS = np.array([0.1, 0.25, 0.4, 0.55, 0.7, 0.8, 0.9, 0.96, 1.0])


def _climb_alone(z2, shat2, log_prior, start, reach, steps):
    """The best log V within ``reach`` of ``start`` and its log Bayes factor by Newton's method, or None if that does not settle."""
    place = start
    for _ in range(steps):
        v = np.exp(place)
        s = v / (v + shat2)
        x = 0.5 * np.log1p(-s) + 0.5 * s * z2 + log_prior
        most = x.max()
        w = np.exp(x - most)
        total = w.sum()
        w /= total
        a = s * (1.0 - s)
        rise = 0.5 * (a * z2 - s)
        slope = w @ rise
        bend = w @ (0.5 * a * ((1.0 - 2.0 * s) * z2 - 1.0) + rise * rise) - slope * slope
        if not bend < 0 or not abs(place - slope / bend - start) < reach:
            return None
        step = -slope / bend
        place, value = place + step, most + np.log(total) + step * (slope + 0.5 * bend * step)
    return (place, value) if abs(step) < 0.01 else None


def _optimise_prior_variance(betahat, shat2, log_prior, previous: float = 0.0):
    """Maximise the effect's log Bayes factor over log V in [-30, 15].

    From a previous positive V the search climbs by Newton's method, as the best one is close once the
    fit settles. If that leads nowhere, a local grid (+-1 on the log scale, step 0.05) follows, and when its best point sits on
    the edge, a coarse grid over the whole range finds the basin, in which the search climbs again.
    V = 0 when no prior variance beats the null (log Bayes factor <= 0).
    """
    z2 = betahat * betahat / shat2

    def climb(start, reach, steps):
        return _climb_alone(z2, shat2, log_prior, start, reach, steps)
    best = found = None
    if previous > 0:
        start = np.log(previous)
        found = climb(start, 0.05, 2) or climb(start, 1.0, 5)
        if found is None:
            k, best, _ = _grid_max(z2, shat2, log_prior, start + _LOCAL_STEPS)
            if k in (0, len(_LOCAL_STEPS) - 1):
                best = None
    if found is None and best is None:
        _, best, _ = _grid_max(z2, shat2, log_prior, _COARSE_GRID)
        found = climb(best, 1.0, 5)
        if found is None:
            _, best, _ = _grid_max(z2, shat2, log_prior, best + _LOCAL_STEPS)
    best, f = found or climb(best, 0.05, 2) or _grid_max(z2, shat2, log_prior, best + _FINE_STEPS)[1:]
    best = min(max(best, LOG_V_MIN), LOG_V_MAX)
    return (float(np.exp(best)), float(f)) if f > 0 else (0.0, 0.0)


def _joint_scales(alpha, mu, mu2, V, xtx_b, xty, d) -> bool:
    """Scale the sizes of all effects of one locus to their joint optimum, in place; tell whether that was possible.

    Effects on correlated variants that pull against each other creep towards it for thousands of
    passes when each is refit alone. Where every effect sits does not change, and the bound never falls.
    """
    size = (alpha * mu * mu).sum(axis=1)
    on = np.flatnonzero((V > PRIOR_TOL) & (size > 1e-12))
    if len(on) < 2:
        return False
    a, size, b = alpha[on], size[on], alpha[on] * mu[on]
    between, pull = b @ xtx_b[on].T, b @ xty
    own, spread = (a * mu[on] ** 2 * d).sum(axis=1), (a * mu2[on]).sum(axis=1) - size
    v = V[on]
    for _ in range(5):
        np.fill_diagonal(between, own + size / v)
        try:
            np.linalg.cholesky(between)
            scales = np.linalg.solve(between, pull)
        except np.linalg.LinAlgError:
            return False
        if not np.all(np.isfinite(scales)):
            return False
        v = scales * scales * size + spread
    before = mu[on] ** 2
    mu[on] *= scales[:, None]
    mu2[on] += mu[on] ** 2 - before
    V[on] = v
    xtx_b[on] *= scales[:, None]
    return True


def susie_rss(z: np.ndarray, R: np.ndarray, n: float, L: int = DEFAULT_L,
              prior_variance: float = DEFAULT_PRIOR_VARIANCE, estimate_prior_variance: bool = True,
              tol: float = DEFAULT_TOL, max_iter: int | None = None, pip_tol: float | None = None,
              prior: np.ndarray | None = None) -> SusieFit:
    """Fit the model to one locus: z (p), R (p x p correlation), sample size n.

    ``prior`` is each variant's probability of carrying an effect, uniform by default.

    ``R`` is an array or anything else with ``@`` and ``diagonal()``. Raises ``Contradiction``
    when the effects grow along a direction in which the matrix says that nothing, or next to
    nothing, varies, while the z-scores differ from zero: the bound then has no maximum, or one
    that is absurdly far away.
    """
    z = np.asarray(z, dtype=float)
    p = z.shape[0]
    if p == 0:
        raise ValueError("empty locus")
    if not np.all(np.isfinite(z)):
        raise ValueError("non-finite z-score")
    if not (n is not None and np.isfinite(n) and n >= 2):
        raise ValueError("sample size below 2")
    L = max(1, min(L, p)) if prior is None else L
    sigma2 = 1.0
    scale = n - 1.0
    xty = np.sqrt(scale) * shrink_z(z, n)
    d = scale * R.diagonal().astype(float)
    if np.any(d <= 0):
        raise ValueError("correlation matrix has a non-positive diagonal")
    each = float(d[0]) if np.all(d == d[0]) else d
    yty = scale
    # With a uniform prior and a unit diagonal all variants have the same prior
    # and standard error, which are then carried as scalars.
    prior = 1.0 / p if prior is None else prior
    log_prior = np.log(prior)
    alpha = np.full((L, p), prior)
    mu = np.zeros((L, p))
    mu2 = np.zeros((L, p))
    V = np.full(L, prior_variance)
    lbf = np.zeros(L)
    kl = np.zeros(L)

    # XtX b_l of every effect, kept so each step needs one product with R.
    xtx_b = np.zeros((L, p))
    xtxr = xtx_b.sum(axis=0)
    fit = SusieFit(alpha, mu, mu2, V, lbf)
    prev = -np.inf
    marked = None
    shat2 = sigma2 / each
    for it in count() if max_iter is None else range(max_iter):
        # Fits that take long search for the best prior variances in every tenth pass only. In
        # between, each becomes its effect's second moment, which never lowers the bound either.
        searches = it < SEARCHED_PASSES or it % 10 == 0 or pip_tol is not None
        for l in range(L):
            xtxr_minus = xtxr - xtx_b[l]
            r = xty - xtxr_minus
            betahat = r / each
            if estimate_prior_variance and searches:
                V[l], lbf[l] = _optimise_prior_variance(betahat, shat2, log_prior, V[l] if it else 0.0)
            elif estimate_prior_variance:
                V[l] = alpha[l] @ mu2[l] if V[l] > 0 else 0.0
            if V[l] > 0:
                lbfj = _log_bf(betahat, shat2, V[l]) + log_prior
                most = lbfj.max()
                w = np.exp(lbfj - most)
                total = w.sum()
                alpha[l] = w / total
                if not (estimate_prior_variance and searches):
                    lbf[l] = most + np.log(total)
                post_var = 1.0 / (1.0 / V[l] + each / sigma2)
                mu[l] = (post_var / sigma2) * r
                mu2[l] = post_var + mu[l] * mu[l]
            else:
                lbf[l] = 0.0
                alpha[l] = prior
                mu[l] = 0.0
                mu2[l] = 0.0
            b_l = alpha[l] * mu[l]
            kl[l] = -lbf[l] + (b_l @ r) / sigma2 - 0.5 * (alpha[l] @ (mu2[l] * each)) / sigma2
            xtx_b[l] = scale * (R @ b_l)
            xtxr = xtxr_minus + xtx_b[l]
        b = alpha * mu
        bbar = b.sum(axis=0)
        erss = (yty - 2.0 * bbar @ xty + bbar @ xtxr - np.einsum("lp,lp->", b, xtx_b)
                + (alpha * mu2 * d).sum())
        elbo = -0.5 * n * np.log(2 * np.pi * sigma2) - erss / (2 * sigma2) - kl.sum()
        fit.elbo.append(float(elbo))
        if pip_tol is not None:
            pip = fit.pip()
            settled = it > 0 and np.max(np.abs(pip - last_pip)) < pip_tol
            last_pip = pip
        else:
            settled = (searches or not estimate_prior_variance) and not elbo - prev >= tol
        if settled:
            fit.converged = True
            break
        prev = elbo
        if it > SLOW_PASSES and it % 10 == 9 and not searches and estimate_prior_variance:
            if _joint_scales(alpha, mu, mu2, V, xtx_b, xty, d):
                xtxr = xtx_b.sum(axis=0)
        if it >= SEARCHED_PASSES and it % 10 == 0:
            if marked is not None:
                step = bbar - marked[0]
                slope, bend = step @ (xty - xtxr), step @ (xtxr - marked[1])
                flat = max(scale * p * PRECISION * (step @ step), slope * slope / (2 * MOST_EXPLAINED * yty))
                if slope > tol and bend <= flat:
                    raise Contradiction("z-scores contradict the correlations")
            marked = bbar, xtxr.copy()
    return fit


def _best_of_grids(z2, top, present, shat2, log_p, grids):
    """``_grid_max`` for many loci, each with a grid of its own; also whether the best point lies inside its grid."""
    v = np.exp(grids)
    shrink = 0.5 * v / (v + shat2)
    weights = shrink[:, :, None] * z2[:, None, :]
    sums = (np.exp(weights, out=weights) @ present[:, :, None])[:, :, 0]
    vals = 0.5 * np.log(shat2 / (v + shat2)) + shrink * top + np.log(sums) - log_p
    k, row = vals.argmax(axis=1), np.arange(len(vals))
    inside = (k > 0) & (k < grids.shape[1] - 1)
    c = np.clip(k, 1, grids.shape[1] - 2)
    low, mid, high = vals[row, c - 1], vals[row, c], vals[row, c + 1]
    slope, bend = (high - low) / 2, high - 2 * mid + low
    curved = inside & (bend < 0)
    bend = np.where(curved, bend, -1.0)
    place = grids[row, k] - np.where(curved, slope / bend * (grids[:, 1] - grids[:, 0]), 0.0)
    return inside, place, vals[row, k] - np.where(curved, slope * slope / (2 * bend), 0.0)


def _none_better(z2, top, present, log_p):
    """For each of many loci whether it is certain that no prior variance beats the null.

    With s = V / (V + shat2) the log Bayes factor is a convex function of s, zero at 0, plus log(1 - s) / 2. Between
    two points the first lies below its chord, so where the chords stay below -log(1 - s) / 2 nothing is above zero.
    """
    weights = (0.5 * _SHRINKS[:, None]) * z2[:, None, :]
    convex = np.log((np.exp(weights, out=weights) @ present[:, :, None])[:, :, 0]) + 0.5 * _SHRINKS * top - log_p
    convex = np.concatenate([np.zeros((len(convex), 1)), convex], axis=1)
    start = np.append(0.0, _SHRINKS[:-1])
    slope = (convex[:, 1:] - convex[:, :-1]) / (_SHRINKS - start)
    nearest = np.clip(1.0 - 0.5 / np.maximum(slope, 0.5), start, _SHRINKS)
    with np.errstate(divide="ignore"):
        return np.all(convex[:, :-1] + slope * (nearest - start) <= -0.5 * np.log1p(-nearest), axis=1)


def _climb(z2, top, present, shat2, log_p, start, reach, steps):
    """The best log V within ``reach`` of ``start`` and its log Bayes factor for many loci, by Newton's method; also whether it was found."""
    place, found, top, log_p = start, np.ones(len(start), bool), top[:, 0], log_p[:, 0]
    for _ in range(steps):
        v = np.exp(place)[:, None]
        s = v / (v + shat2)
        w = np.exp(0.5 * s * z2) * present
        total, s = w.sum(axis=1), s[:, 0]
        w *= z2
        mean = w.sum(axis=1) / total
        spread = np.einsum("kp,kp->k", w, z2) / total - mean * mean
        a, mean = s * (1.0 - s), mean + top
        slope, bend = 0.5 * (a * mean - s), 0.5 * a * ((1.0 - 2.0 * s) * mean - 1.0) + 0.25 * a * a * spread
        found &= bend < 0
        step = -slope / np.where(found, bend, -np.inf)
        found &= np.abs(place + step - start) < reach
        step = np.where(found, step, 0.0)
        value = 0.5 * np.log1p(-s) + 0.5 * s * top + np.log(total) - log_p + step * (slope + 0.5 * bend * step)
        place = place + step
    return found & (np.abs(step) < 0.01), place, value


def _optimise_prior_variances(z2, top, present, shat2, log_p, previous, idle):
    """``_optimise_prior_variance`` for one effect of many loci; ``z2`` is relative to its greatest value ``top``.

    Of the loci without a previous one, those that are ``idle`` are known to need none.
    """
    place, value = np.zeros(len(z2)), np.zeros(len(z2))

    def climb(rows, reach, steps):
        near, best, height = _climb(z2[rows], top[rows], present[rows], shat2[rows], log_p[rows], place[rows], reach, steps)
        place[rows[near]], value[rows[near]] = best[near], height[near]
        return rows[~near]

    def search(rows, steps):
        inside, place[rows], value[rows] = _best_of_grids(z2[rows], top[rows], present[rows], shat2[rows], log_p[rows], place[rows, None] + steps)
        return rows[~inside]
    known = previous > 0
    left, far = np.flatnonzero(known), np.flatnonzero(~known & ~idle)
    if len(left):
        place[left] = np.log(previous[left])
        left = climb(left, 0.05, 2)
    if len(left):
        left = climb(left, 1.0, 5)
    if len(left):
        far = np.append(far, search(left, _LOCAL_STEPS))
    if len(far):
        far = far[~_none_better(z2[far], top[far], present[far], log_p[far])]
    if len(far):
        place[far] = 0.0
        search(far, _COARSE_GRID)
        far = climb(far, 1.0, 5)
    if len(far):
        search(far, _LOCAL_STEPS)
    left = np.union1d(left, far)
    if len(left):
        left = climb(left, 0.05, 2)
    if len(left):
        search(left, _FINE_STEPS)
    better = value > 0
    return np.where(better, np.exp(np.clip(place, LOG_V_MIN, LOG_V_MAX)), 0.0)


def susie_many(loci: list[tuple[np.ndarray, np.ndarray, float]], L: int = DEFAULT_L, tol: float = DEFAULT_TOL) -> list[SusieFit | Contradiction]:
    """What ``susie_rss`` finds for each of many loci (z, R, n), fit in common arrays.

    A locus of some dozen variants costs little arithmetic but many calls, which the loci share here. Few
    loci need many passes, so those left after some passes are put together anew and go on in common arrays.
    In passes that cannot be the last the bound is not computed (NaN).
    Each has at least ``L`` variants and a matrix with a unit diagonal.
    """
    found, states, passes = [None] * len(loci), {}, 0
    for k, (z, _, _) in enumerate(loci):
        p = len(z)
        states[k] = (np.stack([np.full((L, p), 1.0 / p), np.zeros((L, p)), np.zeros((L, p))]), np.zeros((3, p)), np.zeros((4, L)), -np.inf, False, [])
    for stage in count():
        until = SHARED_PASSES << stage
        left, chunk = {}, []
        # From the largest down, so that a chunk's first locus tells how wide its arrays are.
        order = sorted(states, key=lambda k: -len(loci[k][0]))
        for k, following in zip(order, [*order[1:], None]):
            chunk.append(k)
            if following is None or len(chunk) == LOCI_TOGETHER or (len(chunk) + 1) * len(loci[chunk[0]][0]) ** 2 > CELLS_TOGETHER:
                left.update(_go_on(loci, chunk, states, passes, until, tol, found))
                chunk = []
        if not left:
            return found
        states, passes = left, until


def _go_on(loci, chunk, states, passes, until, tol, found) -> dict[int, tuple]:
    """Passes from number ``passes`` to ``until`` for the loci ``chunk``; fills ``found`` and returns the states of those left."""
    who, p = np.array(chunk), np.array([len(loci[k][0]) for k in chunk])
    width, L = int(p.max()), states[chunk[0]][2].shape[1]
    n = np.array([loci[k][2] for k in chunk], dtype=float)
    scale = (n - 1.0)[:, None]
    present, xty, R = np.zeros((len(who), width)), np.zeros((len(who), width)), np.zeros((len(who), width, width))
    # By effect, locus and variant: inclusion, mean and fitted values of an effect; by locus and variant: all fitted
    # values, and the effects and fitted values ten passes ago; by effect and locus: V, log Bayes factor, divergence, variance.
    effects, sums, sizes = np.zeros((3, L, len(who), width)), np.zeros((3, len(who), width)), np.zeros((4, L, len(who)))
    for at, k in enumerate(chunk):
        z, matrix, size = loci[k]
        present[at, :p[at]] = 1.0
        xty[at, :p[at]] = np.sqrt(size - 1.0) * shrink_z(np.asarray(z, dtype=float), size)
        R[at, :p[at], :p[at]] = matrix * (size - 1.0)
        effects[:, :, at, :p[at]], sums[:, at, :p[at]], sizes[:, :, at] = states[k][:3]
    last = np.array([states[k][3] for k in chunk])
    # Whether the present residual is known to hold no further effect.
    idle = np.array([states[k][4] for k in chunk])
    bounds = [states[k][5] for k in chunk]
    log_p = np.log(p)[:, None]
    for it in range(passes, until):
        searches = it < SEARCHED_PASSES or it % 10 == 0
        # A fit ends in a pass that searches, if the bound did not rise since the one before. Others need no bound.
        bounded = searches or it % 10 == 9
        (alpha, mu, xtx_b), (V, lbf, kl, post_var), xtxr, yty, shat2 = effects, sizes, sums[0], scale[:, 0], 1.0 / scale
        for l in range(L):
            on = np.flatnonzero((V[l] > 0) | ~idle if searches else V[l] > 0)
            if not len(on):
                continue
            # Effects that are zero stay so here, and without a gap the rows are views, not copies.
            rows = slice(None) if 2 * len(on) > len(who) else on
            others = xtxr[rows] - xtx_b[l, rows]
            r, d, here, lp = xty[rows] - others, scale[rows], present[rows], log_p[rows]
            z2 = r * r / d
            top = z2.max(axis=1, keepdims=True)
            z2 -= top
            if searches:
                v = _optimise_prior_variances(z2, top, here, shat2[rows], lp, V[l, rows], idle[rows])
            else:
                v = post_var[l, rows] + np.einsum("kp,kp,kp->k", alpha[l, rows], mu[l, rows], mu[l, rows])
            V[l, rows], v = v, v[:, None]
            # Without a prior variance all this is zero and every variant as likely as before.
            s = v / (v + shat2[rows])
            a = np.exp(0.5 * s * z2)
            a *= here
            total = a.sum(axis=1, keepdims=True)
            a /= total
            spread = s / d
            m = spread * r
            b = a * m
            fitted = (R[rows] @ b[:, :, None])[:, :, 0]
            alpha[l, rows], mu[l, rows], post_var[l, rows], xtx_b[l, rows], xtxr[rows] = a, m, spread[:, 0], fitted, others + fitted
            idle[rows] = (v[:, 0] == 0) & (idle[rows] | searches)
            if bounded:
                lbf[l, rows] = bf = (0.5 * np.log1p(-s) + 0.5 * s * top + np.log(total) - lp)[:, 0]
                kl[l, rows] = np.einsum("kp,kp->k", b, r) - bf - 0.5 * d[:, 0] * (spread[:, 0] + np.einsum("kp,kp->k", b, m))
        if not bounded:
            for own in bounds:
                own.append(np.nan)
            continue
        b = alpha * mu
        bbar = b.sum(axis=0)
        erss = (yty + np.einsum("kp,kp->k", bbar, xtxr - 2.0 * xty) - np.einsum("lkp,lkp->k", b, xtx_b)
                + yty * (post_var.sum(axis=0) + np.einsum("lkp,lkp->k", b, mu)))
        elbo = -0.5 * n * np.log(2 * np.pi) - erss / 2 - kl.sum(axis=0)
        for own, bound in zip(bounds, elbo.tolist()):
            own.append(bound)
        ended = ~(elbo - last >= tol) if searches else np.zeros(len(who), bool)
        for k in np.flatnonzero(ended):
            a, m, var = alpha[:, k, :p[k]].copy(), mu[:, k, :p[k]].copy(), post_var[:, k, None]
            found[who[k]] = SusieFit(a, m, np.where(var > 0, var + m * m, 0.0), V[:, k].copy(), lbf[:, k].copy(), bounds[k], True)
        last = elbo
        if it > SLOW_PASSES and it % 10 == 9:
            for k in range(len(who)):
                m, own, fitted = mu[:, k].copy(), V[:, k].copy(), xtx_b[:, k].copy()
                if _joint_scales(alpha[:, k], m, post_var[:, k, None] + m * m, own, fitted, xty[k], scale[k, 0]):
                    mu[:, k], V[:, k], xtx_b[:, k], xtxr[k], idle[k] = m, own, fitted, fitted.sum(axis=0), False
        if it >= SEARCHED_PASSES and it % 10 == 0:
            if it >= SEARCHED_PASSES + 10:
                step = bbar - sums[1]
                slope, bend = np.einsum("kp,kp->k", step, xty - xtxr), np.einsum("kp,kp->k", step, xtxr - sums[2])
                flat = np.maximum(yty * p * PRECISION * np.einsum("kp,kp->k", step, step), slope * slope / (2 * MOST_EXPLAINED * yty))
                for k in np.flatnonzero(~ended & (slope > tol) & (bend <= flat)):
                    found[who[k]], ended[k] = Contradiction("z-scores contradict the correlations"), True
            sums[1], sums[2] = bbar, xtxr
        if ended.any():
            go = np.flatnonzero(~ended)
            if not len(go):
                return {}
            width = int(p[go].max())
            who, p, n, scale, log_p, last, idle = (x[go] for x in (who, p, n, scale, log_p, last, idle))
            bounds = [bounds[k] for k in go]
            present, xty, R = present[go, :width], xty[go, :width], R[go, :width, :width]
            effects, sums, sizes = effects[:, :, go, :width], sums[:, go, :width], sizes[:, :, go]
    return {int(k): (effects[:, :, at, :p[at]], sums[:, at, :p[at]], sizes[:, :, at], last[at], idle[at], bounds[at]) for at, k in enumerate(who)}


def check_inputs(z: np.ndarray, R: np.ndarray | None, n) -> None:
    """Raise ValueError for a locus the model cannot take (``R=None``: skip the matrix check)."""
    if len(z) == 0:
        raise ValueError("empty locus")
    if not np.all(np.isfinite(z)):
        raise ValueError("non-finite z-score")
    if not (n is not None and np.isfinite(n) and n >= 2):
        raise ValueError("sample size below 2")
    if R is not None and np.any(np.diag(R) <= 0):
        raise ValueError("correlation matrix has a non-positive diagonal")


@dataclass
class CredibleSet:
    effect: int        # 0-based effect number
    members: np.ndarray
    coverage: float
    purity: float      # smallest absolute correlation among members


def least_correlation(R, members: np.ndarray) -> float:
    """The smallest absolute correlation among some variants."""
    return float(np.abs(R[np.ix_(members, members)]).min()) if isinstance(R, np.ndarray) else R.least_correlation(members)


def credible_sets(fit: SusieFit, R: np.ndarray, coverage: float = DEFAULT_COVERAGE,
                  min_abs_corr: float = DEFAULT_MIN_ABS_CORR, prior_tol: float = PRIOR_TOL) -> list[CredibleSet]:
    """Credible sets of the active effects, pure enough, duplicates dropped, by purity."""
    found: list[CredibleSet] = []
    seen = set()
    for l in range(fit.alpha.shape[0]):
        if fit.prior_variance[l] <= prior_tol:
            continue
        order = np.argsort(-fit.alpha[l], kind="stable")
        cum = np.cumsum(fit.alpha[l][order])
        k = int(np.searchsorted(cum, coverage) + 1)
        k = min(k, len(order))
        members = np.sort(order[:k])
        key = tuple(members.tolist())
        if key in seen:
            continue
        seen.add(key)
        purity = least_correlation(R, members) if len(members) > 1 else 1.0
        if purity >= min_abs_corr:
            found.append(CredibleSet(l, members, float(cum[k - 1]), purity))
    found.sort(key=lambda cs: -cs.purity)
    return found


def cs_labels(sets: list[CredibleSet], p: int) -> list:
    """Per variant: 'CS<k>' labels of the sets holding it joined by ';', or None."""
    labels = [[] for _ in range(p)]
    for k, cs in enumerate(sets, start=1):
        for j in cs.members:
            labels[j].append(k)
    return [";".join(f"CS{k}" for k in sorted(ks)) if ks else None for ks in labels]
