"""Binomial logit fits of many candidate models in shared passes.

Iteratively reweighted least squares needs, per model and iteration, the
weighted cross products X'WX and X'Wz. One ``mapInPandas`` pass computes
them for every candidate model at once with numpy on each partition and
emits one long row per (model, slot); a grouped sum adds the partitions up.
Only those small matrices reach the driver, which solves each p x p system.
Stepwise selection therefore costs a handful of passes per step, however
many candidate models the step compares.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERCEPT = "(Intercept)"
MAX_ITER = 25
TOL = 1e-9


def _cross_pass(df: DataFrame, y: str, xs: list[str], models: list[list[int]],
                betas: list[np.ndarray], parts: list[int] | None = None) -> list[tuple]:
    """Summed (X'WX, X'Wz, log-likelihood, n) per model at ``betas``, over all rows
    or those whose ``_part`` is the model's number in ``parts``."""
    sizes = [len(m) + 1 for m in models]

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = [None] * len(models)
        for b in batches:
            target = b[y].to_numpy(dtype="float64")
            x = np.column_stack([np.ones(len(b))] + [b[c].to_numpy(dtype="float64") for c in xs])
            for i, (m, beta) in enumerate(zip(models, betas)):
                xm, yy = x[:, [0] + [j + 1 for j in m]], target
                if parts is not None:
                    own = b["_part"].to_numpy() == parts[i]
                    xm, yy = xm[own], target[own]
                eta = xm @ beta
                mu = 1.0 / (1.0 + np.exp(-eta))
                mu = np.clip(mu, 1e-12, 1 - 1e-12)
                w = mu * (1 - mu)
                z = eta + (yy - mu) / w
                ll = float(np.sum(yy * eta - (np.maximum(eta, 0) + np.log1p(np.exp(-np.abs(eta))))))
                xtwx = xm.T @ (w[:, None] * xm)
                xtwz = xm.T @ (w * z)
                vec = np.concatenate([xtwx.ravel(), xtwz, [ll, float(len(yy))]])
                acc[i] = vec if acc[i] is None else acc[i] + vec
        rows = []
        for i, vec in enumerate(acc):
            if vec is not None:
                rows.append(pd.DataFrame({"model": i, "slot": np.arange(len(vec)), "v": vec}))
        if rows:
            yield pd.concat(rows, ignore_index=True)

    found = df.select(y, *xs, *(["_part"] if parts is not None else [])).mapInPandas(part, "model int, slot int, v double")
    sums = found.groupBy("model", "slot").agg(F.sum("v").alias("v")).collect()
    vecs = [np.zeros(k * k + k + 2) for k in sizes]
    for r in sums:
        vecs[r["model"]][r["slot"]] = r["v"]
    out = []
    for k, vec in zip(sizes, vecs):
        out.append((vec[:k * k].reshape(k, k), vec[k * k:k * k + k], vec[-2], int(vec[-1])))
    return out


def _independent(xtx: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Indices of columns not linearly dependent on earlier ones (in
    order), from a cross-product matrix; constant columns fall out against
    the intercept."""
    d = np.sqrt(np.maximum(np.diag(xtx), 0))
    d[d == 0] = 1.0
    a = xtx / np.outer(d, d)
    keep: list[int] = []
    for j in range(a.shape[0]):
        trial = keep + [j]
        sub = a[np.ix_(trial, trial)]
        if np.linalg.matrix_rank(sub, tol=tol * max(1.0, np.abs(sub).max())) == len(trial):
            keep.append(j)
    return keep


def fit_logits(df: DataFrame, y: str, xs: list[str], models: list[list[str]],
               part: str | None = None) -> list[dict]:
    """Maximum-likelihood logit of 0/1 ``y`` for each model (a list of
    predictor names, intercept implied) over rows complete in y and xs. With
    ``part``, a column of whole numbers, model k has only the rows where it is k.

    Each result: terms, beta (None for aliased terms), se, loglik, k (free
    parameters), aic, n, converged. Terms that are constant or linear
    combinations of earlier terms are aliased, as a QR with column order
    would find them.
    """
    d = df.filter(F.col(y).isNotNull())
    for x in xs:
        d = d.filter(F.col(x).isNotNull())
    d = d.select(F.col(y).cast("double").alias(y), *[F.col(x).cast("double").alias(x) for x in xs],
                 *([F.col(part).alias("_part")] if part else []))
    numbers = list(range(len(models)))
    own = (lambda some: some) if part else (lambda some: None)
    idx = [[xs.index(t) for t in m] for m in models]
    first = _cross_pass(d, y, xs, idx, [np.zeros(len(m) + 1) for m in idx], own(numbers))
    kept = [_independent(xtwx) for xtwx, _, _, _ in first]
    # Refit on free columns only.
    free = [[idx[i][j - 1] for j in kept[i] if j > 0] for i in range(len(idx))]
    has_int = [0 in k for k in kept]
    betas = [np.zeros(len(f) + 1) for f in free]
    lls = [None] * len(free)
    done = [False] * len(free)
    conv = [False] * len(free)
    stats = None
    for _ in range(MAX_ITER):
        active = [i for i in range(len(free)) if not done[i]]
        if not active:
            break
        res = _cross_pass(d, y, xs, [free[i] for i in active], [betas[i] for i in active], own(active))
        for i, (xtwx, xtwz, ll, n) in zip(active, res):
            if lls[i] is not None and abs(ll - lls[i]) / (abs(ll) + 0.1) < TOL:
                done[i] = conv[i] = True
                continue
            lls[i] = ll
            betas[i] = np.linalg.solve(xtwx, xtwz) if np.linalg.cond(xtwx) < 1e14 \
                else np.linalg.pinv(xtwx) @ xtwz
    stats = _cross_pass(d, y, xs, free, betas, own(numbers))
    out = []
    for i, m in enumerate(models):
        xtwx, _, ll, n = stats[i]
        cov = np.linalg.pinv(xtwx)
        se_free = np.sqrt(np.maximum(np.diag(cov), 0))
        terms = [INTERCEPT, *m]
        beta_full: list[float | None] = [None] * len(terms)
        se_full: list[float | None] = [None] * len(terms)
        free_terms = [0] + [1 + idx[i].index(c) for c in free[i]] if has_int[i] else \
            [1 + idx[i].index(c) for c in free[i]]
        for pos, t in enumerate(free_terms):
            beta_full[t] = float(betas[i][pos])
            se_full[t] = float(se_free[pos])
        k = len(free[i]) + 1
        out.append({"terms": terms, "beta": beta_full, "se": se_full, "loglik": ll,
                    "k": k, "aic": 2 * k - 2 * ll, "n": n, "converged": conv[i]})
    return out


def normal_p(z: float | None) -> float | None:
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def stepwise_aic(df: DataFrame, y: str, xs: list[str], max_steps: int = 100) -> dict:
    """Bidirectional stepwise selection by AIC from the full model: each
    step fits every one-term drop and one-term add together and takes the
    best if it lowers AIC."""
    current = list(xs)
    best = fit_logits(df, y, xs, [current])[0]
    for _ in range(max_steps):
        cands = [[t for t in current if t != drop] for drop in current]
        cands += [current + [add] for add in xs if add not in current]
        cands = [[t for t in xs if t in c] for c in cands]
        fits = fit_logits(df, y, xs, cands)
        j = int(np.argmin([f["aic"] for f in fits]))
        if fits[j]["aic"] < best["aic"] - 1e-9:
            best, current = fits[j], cands[j]
        else:
            break
    return best
