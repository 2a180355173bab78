"""Likelihood fits with full inference: OLS, logistic, Poisson, negative
binomial (NB2), multinomial logit and proportional-odds logit.

Every iteration is one distributed pass over the training rows that
returns only the log-likelihood, gradient and Hessian (O(q^2) numbers);
the Newton step is solved on the Spark driver. OLS needs one Gram pass.
Logistic and Poisson passes are Spark SQL aggregates; the negative
binomial, multinomial and ordinal passes evaluate their derivatives with
NumPy inside ``mapInPandas`` tasks and sum the per-task results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.design import gram, linear_predictor, solve_min_norm

MAX_ITER = 100


@dataclass
class Fit:
    terms: list[str]
    beta: np.ndarray
    cov: np.ndarray
    n: int
    loglik: float | None = None
    converged: bool = True
    iterations: int = 0
    warnings: list[str] = field(default_factory=list)
    extra: dict = field(default_factory=dict)

    @property
    def std_error(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0, None))


# ---------------------------------------------------------------- OLS

def fit_ols(train: DataFrame, xcols: list[Column], y: Column, terms: list[str]) -> Fit:
    """Least squares (minimum-norm when rank-deficient) from one Gram pass,
    then one pass for the exact residual sum of squares."""
    G, b, yy, n = gram(train, xcols, y)
    beta, Ginv, rank = solve_min_norm(G, b)
    resid = y - linear_predictor(xcols, beta)
    r = train.agg(F.sum(resid * resid).alias("rss"), F.var_pop(y).alias("vy"), F.count(F.lit(1)).alias("n")).collect()[0]
    n = int(r["n"])
    rss = float(r["rss"] or 0.0)
    df_resid = n - rank
    sigma2 = rss / df_resid if df_resid > 0 else math.nan
    fit = Fit(terms, beta, sigma2 * Ginv, n)
    tss = float(r["vy"] or 0.0) * n
    has_const = "const" in terms
    r2 = 1 - rss / tss if tss > 0 else math.nan
    df_model = rank - (1 if has_const else 0)
    adj = 1 - (1 - r2) * (n - (1 if has_const else 0)) / df_resid if df_resid > 0 else math.nan
    fstat = ((tss - rss) / df_model) / (rss / df_resid) if df_model > 0 and df_resid > 0 and rss > 0 else math.nan
    llf = -n / 2 * (math.log(2 * math.pi * rss / n) + 1) if rss > 0 else math.nan
    fit.loglik = llf
    fit.extra = {"rss": rss, "sigma2": sigma2, "xtx_inv": Ginv, "rank": rank, "df_resid": df_resid,
                 "r2": r2, "adj_r2": adj, "f": fstat, "aic": -2 * llf + 2 * rank,
                 "bic": -2 * llf + rank * math.log(n)}
    if rank < len(terms):
        fit.warnings.append("design is rank-deficient; minimum-norm solution")
    return fit


# ---------------------------------------------------- Newton iterations

def newton(evaluate, theta0: np.ndarray, max_iter: int = MAX_ITER, tol: float = 1e-9):
    """Maximise a log-likelihood given evaluate(theta) -> (ll, grad, hess),
    with step halving. Returns (theta, ll, hess, converged, iterations)."""
    theta = np.array(theta0, dtype=float)
    ll, g, H = evaluate(theta)
    for it in range(1, max_iter + 1):
        try:
            step = -np.linalg.solve(H, g)
        except np.linalg.LinAlgError:
            step = -np.linalg.pinv(H) @ g
        t = 1.0
        while True:
            cand = theta + t * step
            ll_c, g_c, H_c = evaluate(cand)
            if np.isfinite(ll_c) and ll_c >= ll - 1e-12 * (1 + abs(ll)):
                break
            t /= 2
            if t < 1e-10:
                return theta, ll, H, False, it
        change = np.max(np.abs(cand - theta)) if len(theta) else 0.0
        improvement = ll_c - ll
        theta, ll, g, H = cand, ll_c, g_c, H_c
        if change < tol * (1 + np.max(np.abs(theta))) or abs(improvement) < 1e-12 * (1 + abs(ll)):
            return theta, ll, H, True, it
    return theta, ll, H, False, max_iter


def _cov_from_hessian(H: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.inv(-H)
    except np.linalg.LinAlgError:
        return np.linalg.pinv(-H)


def _softplus(eta: Column) -> Column:
    return F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))


# ------------------------------------------------------------ logistic

def fit_logistic(train: DataFrame, xcols: list[Column], y: Column, terms: list[str]) -> Fit:
    """Unpenalised binary logit by Newton; each step is one SQL aggregate."""
    p = len(xcols)
    base = train.select(*[x.alias(f"x{i}") for i, x in enumerate(xcols)], y.cast("double").alias("y")).cache()
    X = [F.col(f"x{i}") for i in range(p)]
    yc = F.col("y")

    def evaluate(beta):
        eta = linear_predictor(X, beta)
        mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        w = mu * (F.lit(1.0) - mu)
        aggs = [F.sum(yc * eta - _softplus(eta)).alias("ll")]
        aggs += [F.sum(X[i] * (yc - mu)).alias(f"g{i}") for i in range(p)]
        aggs += [F.sum(w * X[i] * X[j]).alias(f"h{i}_{j}") for i in range(p) for j in range(i, p)]
        r = base.agg(*aggs).collect()[0]
        g = np.array([r[f"g{i}"] for i in range(p)], dtype=float)
        H = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                H[i, j] = H[j, i] = -(r[f"h{i}_{j}"] or 0.0)
        return float(r["ll"]), g, H

    beta, ll, H, ok, it = newton(evaluate, np.zeros(p))
    n, ybar = base.agg(F.count(F.lit(1)), F.avg("y")).collect()[0]
    base.unpersist()
    fit = Fit(terms, beta, _cov_from_hessian(H), int(n), ll, ok, it)
    ll0 = n * (ybar * math.log(ybar) + (1 - ybar) * math.log(1 - ybar)) if 0 < ybar < 1 else 0.0
    fit.extra = {"aic": -2 * ll + 2 * p, "bic": -2 * ll + p * math.log(n),
                 "mcfadden_r2": 1 - ll / ll0 if ll0 else math.nan, "ll_null": ll0}
    if not ok:
        fit.warnings.append("did not converge")
    if np.max(np.abs(beta)) > 20 or not np.all(np.isfinite(fit.std_error)):
        fit.warnings.append("possible separation: very large coefficients")
    return fit


# ------------------------------------------------------------- Poisson

def fit_poisson(train: DataFrame, xcols: list[Column], y: Column, terms: list[str]) -> Fit:
    """Poisson regression with log link by Newton (SQL aggregates)."""
    p = len(xcols)
    base = train.select(*[x.alias(f"x{i}") for i, x in enumerate(xcols)], y.cast("double").alias("y")).cache()
    X = [F.col(f"x{i}") for i in range(p)]
    yc = F.col("y")
    const = _log_factorial_sum(base, "y")
    ybar = base.agg(F.avg("y")).collect()[0][0]

    def evaluate(beta):
        eta = linear_predictor(X, beta)
        mu = F.exp(eta)
        aggs = [F.sum(yc * eta - mu).alias("ll")]
        aggs += [F.sum(X[i] * (yc - mu)).alias(f"g{i}") for i in range(p)]
        aggs += [F.sum(mu * X[i] * X[j]).alias(f"h{i}_{j}") for i in range(p) for j in range(i, p)]
        r = base.agg(*aggs).collect()[0]
        g = np.array([r[f"g{i}"] for i in range(p)], dtype=float)
        H = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                H[i, j] = H[j, i] = -(r[f"h{i}_{j}"] or 0.0)
        return float(r["ll"]) - const, g, H

    beta0 = np.zeros(p)
    if "const" in terms and ybar and ybar > 0:
        beta0[terms.index("const")] = math.log(ybar)
    beta, ll, H, ok, it = newton(evaluate, beta0)
    eta = linear_predictor(X, beta)
    mu = F.exp(eta)
    r = base.agg(F.count(F.lit(1)).alias("n"),
                 F.sum((yc - mu) * (yc - mu) / mu).alias("pearson"),
                 F.sum(F.lit(2.0) * (F.when(yc == 0, F.lit(0.0)).otherwise(yc * F.log(yc / mu)) - (yc - mu)))
                 .alias("deviance")).collect()[0]
    base.unpersist()
    n = int(r["n"])
    fit = Fit(terms, beta, _cov_from_hessian(H), n, ll, ok, it)
    fit.extra = {"aic": -2 * ll + 2 * p, "bic": -2 * ll + p * math.log(n), "pearson_chi2": r["pearson"],
                 "deviance": r["deviance"], "df_resid": n - p}
    if not ok:
        fit.warnings.append("did not converge")
    return fit


def _log_factorial_sum(df: DataFrame, ycol: str) -> float:
    """Sum of ln(y!) over rows, from the distinct counts (a bounded table)."""
    rows = df.groupBy(ycol).count().collect()
    return float(sum(math.lgamma(float(r[0]) + 1) * r[1] for r in rows if r[0] is not None))


# ------------------------------------------- per-task NumPy derivatives

def _task_sums(df: DataFrame, cols: list[str], fn, length: int) -> np.ndarray:
    """Apply fn(pdf) -> vector of ``length`` to every batch and add the
    results across all tasks (a per-index sum after the map)."""
    def run(batches):
        acc = np.zeros(length)
        for pdf in batches:
            if len(pdf):
                acc += fn(pdf)
        yield pd.DataFrame({"k": np.arange(length, dtype=np.int64), "v": acc})

    parts = df.select(*cols).mapInPandas(run, "k LONG, v DOUBLE")
    out = np.zeros(length)
    for r in parts.groupBy("k").agg(F.sum("v").alias("v")).collect():
        out[r["k"]] = r["v"]
    return out


def _pack(ll, g, H):
    return np.concatenate([[ll], g, H.ravel()])


def _unpack(v, q):
    return v[0], v[1:1 + q], v[1 + q:].reshape(q, q)


def fit_negative_binomial(train: DataFrame, xcols: list[Column], y: Column, terms: list[str],
                          start: np.ndarray | None = None) -> Fit:
    """NB2 (variance mu + alpha mu^2) by Newton on (beta, ln alpha)."""
    p = len(xcols)
    base = train.select(*[x.alias(f"x{i}") for i, x in enumerate(xcols)], y.cast("double").alias("y")).cache()
    cols = [f"x{i}" for i in range(p)] + ["y"]
    const = _log_factorial_sum(base, "y")
    q = p + 1

    def evaluate(theta):
        beta, a = theta[:p].copy(), float(theta[p])

        def fn(pdf):
            X = pdf[cols[:p]].to_numpy(dtype=float)
            yv = pdf["y"].to_numpy(dtype=float)
            eta = X @ beta
            mu = np.exp(eta)
            r = math.exp(-a)
            ymax = int(yv.max()) if len(yv) else 0
            j = np.arange(ymax, dtype=float)
            cl = np.concatenate([[0.0], np.cumsum(np.log(r + j))])
            c1 = np.concatenate([[0.0], np.cumsum(1.0 / (r + j))])
            c2 = np.concatenate([[0.0], np.cumsum(1.0 / (r + j) ** 2)])
            yi = yv.astype(int)
            rm = r + mu
            ll = np.sum(cl[yi] + r * math.log(r) - r * np.log(rm) + yv * eta - yv * np.log(rm))
            d_eta = r * (yv - mu) / rm
            d_r = c1[yi] + math.log(r) + 1 - np.log(rm) - (r + yv) / rm
            h_eta = -r * mu * (r + yv) / rm ** 2
            h_eta_r = (yv - mu) * mu / rm ** 2
            h_r = -c2[yi] + 1 / r - 1 / rm - (mu - yv) / rm ** 2
            g = np.concatenate([X.T @ d_eta, [np.sum(-r * d_r)]])
            H = np.zeros((q, q))
            H[:p, :p] = (X * h_eta[:, None]).T @ X
            cross = X.T @ (-r * h_eta_r)
            H[:p, p] = H[p, :p] = cross
            H[p, p] = np.sum(r * d_r + r * r * h_r)
            return _pack(ll, g, H)

        ll, g, H = _unpack(_task_sums(base, cols, fn, 1 + q + q * q), q)
        return ll - const, g, H

    theta0 = np.concatenate([start if start is not None else np.zeros(p), [math.log(0.5)]])
    theta, ll, H, ok, it = newton(evaluate, theta0)
    n = base.count()
    base.unpersist()
    cov = _cov_from_hessian(H)
    fit = Fit(terms, theta[:p], cov[:p, :p], n, ll, ok, it)
    fit.extra = {"alpha": math.exp(theta[p]), "aic": -2 * ll + 2 * q, "bic": -2 * ll + q * math.log(n)}
    if not ok:
        fit.warnings.append("did not converge")
    if fit.extra["alpha"] < 1e-6:
        fit.warnings.append("alpha near zero: no overdispersion beyond Poisson")
    return fit


def fit_multinomial(train: DataFrame, xcols: list[Column], label_code: Column, terms: list[str],
                    n_classes: int) -> Fit:
    """Multinomial logit with class 0 as reference; parameters are the
    coefficient vectors of classes 1..K-1 stacked."""
    p, J = len(xcols), n_classes - 1
    q = p * J
    base = train.select(*[x.alias(f"x{i}") for i, x in enumerate(xcols)], label_code.cast("int").alias("y")).cache()
    cols = [f"x{i}" for i in range(p)] + ["y"]

    def evaluate(theta):
        B = theta.reshape(J, p).copy()

        def fn(pdf):
            X = pdf[cols[:p]].to_numpy(dtype=float)
            yv = pdf["y"].to_numpy(dtype=int)
            eta = np.column_stack([np.zeros(len(X)), X @ B.T])
            m = eta.max(axis=1, keepdims=True)
            e = np.exp(eta - m)
            P = e / e.sum(axis=1, keepdims=True)
            ll = np.sum(eta[np.arange(len(X)), yv] - (m[:, 0] + np.log(e.sum(axis=1))))
            Y = np.zeros_like(P)
            Y[np.arange(len(X)), yv] = 1
            R = (Y - P)[:, 1:]
            g = (R.T @ X).ravel()
            H = np.zeros((q, q))
            Pj = P[:, 1:]
            for a in range(J):
                for b in range(J):
                    w = Pj[:, a] * ((1.0 if a == b else 0.0) - Pj[:, b])
                    H[a * p:(a + 1) * p, b * p:(b + 1) * p] = -(X * w[:, None]).T @ X
            return _pack(ll, g, H)

        return _unpack(_task_sums(base, cols, fn, 1 + q + q * q), q)

    theta, ll, H, ok, it = newton(evaluate, np.zeros(q))
    n = base.count()
    base.unpersist()
    fit = Fit(terms, theta, _cov_from_hessian(H), n, ll, ok, it)
    fit.extra = {"aic": -2 * ll + 2 * q, "bic": -2 * ll + q * math.log(n)}
    if not ok:
        fit.warnings.append("did not converge")
    return fit


def _logistic(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def fit_ordinal(train: DataFrame, xcols: list[Column], level_code: Column, terms: list[str],
                n_levels: int) -> Fit:
    """Proportional-odds logit: P(y <= k) = F(theta_k - x.beta), no intercept.
    Parameters: beta, theta_1, then ln(theta_k - theta_{k-1}) for k >= 2.
    The gradient is analytic; the Hessian is its central difference,
    evaluated inside the same task pass."""
    p, K = len(xcols), n_levels
    q = p + K - 1
    base = train.select(*[x.alias(f"x{i}") for i, x in enumerate(xcols)], level_code.cast("int").alias("y")).cache()
    cols = [f"x{i}" for i in range(p)] + ["y"]

    def grad_ll(theta, X, yv):
        beta = theta[:p]
        cuts = np.cumsum(np.concatenate([[theta[p]], np.exp(theta[p + 1:])]))
        eta = X @ beta
        ext = np.concatenate([[-np.inf], cuts, [np.inf]])
        up, lo = ext[yv + 1] - eta, ext[yv] - eta
        Fu, Fl = _logistic(up), _logistic(lo)
        fu, fl = Fu * (1 - Fu), Fl * (1 - Fl)
        prob = np.clip(Fu - Fl, 1e-300, None)
        ll = np.sum(np.log(prob))
        d_eta = -(fu - fl) / prob
        # derivative with respect to each cut-point theta_m (m = 1..K-1)
        d_cut = np.zeros((len(X), K - 1))
        idx = np.arange(len(X))
        has_up = yv < K - 1
        has_lo = yv > 0
        d_cut[idx[has_up], yv[has_up]] += fu[has_up] / prob[has_up]
        d_cut[idx[has_lo], yv[has_lo] - 1] -= fl[has_lo] / prob[has_lo]
        g_cut = d_cut.sum(axis=0)
        # map cut-point derivatives to (theta_1, log increments)
        g_param = np.zeros(K - 1)
        g_param[0] = g_cut.sum()
        for m in range(1, K - 1):
            g_param[m] = math.exp(theta[p + m]) * g_cut[m:].sum()
        return ll, np.concatenate([X.T @ d_eta, g_param])

    def evaluate(theta):
        theta = theta.copy()

        def fn(pdf):
            X = pdf[cols[:p]].to_numpy(dtype=float)
            yv = pdf["y"].to_numpy(dtype=int)
            ll, g = grad_ll(theta, X, yv)
            H = np.zeros((q, q))
            for k in range(q):
                h = 1e-5 * max(1.0, abs(theta[k]))
                tp, tm = theta.copy(), theta.copy()
                tp[k] += h
                tm[k] -= h
                H[:, k] = (grad_ll(tp, X, yv)[1] - grad_ll(tm, X, yv)[1]) / (2 * h)
            return _pack(ll, g, H)

        ll, g, H = _unpack(_task_sums(base, cols, fn, 1 + q + q * q), q)
        return ll, g, (H + H.T) / 2

    counts = {r[0]: r[1] for r in base.groupBy("y").count().collect()}
    n = sum(counts.values())
    cum = np.cumsum([counts.get(k, 0) for k in range(K)])[:-1] / n
    cum = np.clip(cum, 1e-6, 1 - 1e-6)
    cuts0 = np.log(cum / (1 - cum))
    theta0 = np.concatenate([np.zeros(p), [cuts0[0]], np.log(np.maximum(np.diff(cuts0), 1e-3))])
    theta, ll, H, ok, it = newton(evaluate, theta0)
    base.unpersist()
    fit = Fit(terms, theta, _cov_from_hessian(H), n, ll, ok, it)
    fit.extra = {"aic": -2 * ll + 2 * q, "bic": -2 * ll + q * math.log(n),
                 "cutpoints": list(np.cumsum(np.concatenate([[theta[p]], np.exp(theta[p + 1:])])))}
    if not ok:
        fit.warnings.append("did not converge")
    return fit
