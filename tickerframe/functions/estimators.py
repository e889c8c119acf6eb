"""Small per-symbol estimators, run inside grouped pandas tasks.

Each member maps a look-back window (L rows x f scaled features, close in column 0) to the
next scaled close. ``fit`` returns a flat parameter vector and a per-epoch history; the
same vector drives ``predict``, so a stored model reproduces its forecasts exactly.

Members:
- ``drift``: last close plus the mean one-step change of the training targets.
- ``ar1``: a line through the last close (least squares; the mean if it is constant).
- ``ridge_lags``: ridge on the last five closes of the window.
- ``ridge_features``: ridge on the last row of all features.
- ``gd_window``: linear on the whole window, trained epoch by epoch with gradient descent
  and early stopping on the validation loss (the best epoch is kept).
"""

from __future__ import annotations

import numpy as np

MEMBERS = ["drift", "ar1", "ridge_lags", "ridge_features", "gd_window"]
RIDGE_PENALTY = 0.001
#: What a caller can set for the members: the penalty of both ridges, the closes that ``ridge_lags``
#: sees, and how long ``gd_window`` trains at most and without getting better.
DEFAULTS = {"ridge_penalty": RIDGE_PENALTY, "lags": 5, "max_epochs": 50, "patience": 15}


def ridge_fit(X: np.ndarray, y: np.ndarray, penalty: float = RIDGE_PENALTY):
    """Minimise |y - b - Xw|^2 + penalty |w|^2 with an unpenalised intercept b."""
    xm = X.mean(axis=0)
    ym = y.mean()
    Xc = X - xm
    n, d = Xc.shape
    if n < d:
        alpha = np.linalg.solve(Xc @ Xc.T + penalty * np.eye(n), y - ym)
        w = Xc.T @ alpha
    else:
        w = np.linalg.solve(Xc.T @ Xc + penalty * np.eye(d), Xc.T @ (y - ym))
    return float(ym - xm @ w), w


def windows(V: np.ndarray, lookback: int):
    """All samples of a (n, f) series: W[i] = rows i..i+L-1 (L x f), y[i] = V[i+L, 0]."""
    n, f = V.shape
    if n <= lookback:
        return np.empty((0, lookback, f)), np.empty(0)
    W = np.lib.stride_tricks.sliding_window_view(V, (lookback, f))[: n - lookback, 0]
    return np.ascontiguousarray(W), V[lookback:, 0].copy()


def window_products(V: np.ndarray, lookback: int) -> np.ndarray:
    """The products of all pairs of flattened windows of ``lookback`` rows, without building these.

    Two windows' product is a sum of ``lookback`` neighbours on a diagonal of the rows' products.
    Read in rows of ``n`` + 1, these have their diagonals below one another, so that running sums
    of the columns give all of them in the memory of one matrix.
    """
    n, m = len(V), len(V) - lookback + 1
    flat = np.zeros(n * (n + 1))
    np.matmul(V, V.T, out=flat[: n * n].reshape(n, n))
    sums = flat.reshape(n, n + 1)
    np.cumsum(sums, axis=0, out=sums)
    for end in range(n, lookback, -lookback):  # from the last rows on, since the earlier sums are still needed
        start = max(end - lookback, lookback)
        sums[start:end] -= sums[start - lookback : end - lookback]
    return sums[lookback - 1 :].reshape(-1)[: m * n].reshape(m, n)[:, :m]


def window_values(b: float, w: np.ndarray, V: np.ndarray, lookback: int) -> np.ndarray:
    """What a linear model gives for each of the :func:`windows` of a series, without building them."""
    parts = V[:-1] @ w.reshape(lookback, V.shape[1]).T  # what a row adds at each place of a window
    return b + np.lib.stride_tricks.sliding_window_view(parts, lookback, axis=0).diagonal(axis1=1, axis2=2).sum(axis=1)


def ridge_fit_series(V: np.ndarray, lookback: int, penalty: float, samples: int | None = None):
    """:func:`ridge_fit` on the first ``samples`` flattened :func:`windows` of a series, without building them."""
    n = len(V) - lookback if samples is None else samples
    rows, y = V[: n + lookback - 1], V[lookback : lookback + n, 0]
    middle = rows.mean(axis=0)
    rows = rows - middle
    K = window_products(rows, lookback)
    K.flat[:: n + 1] += penalty
    # The intercept is free, so the windows' weights add up to 0.
    alpha, even = np.linalg.solve(K, np.stack([y - y.mean(), np.ones(n)], axis=1)).T
    alpha = alpha - even * (alpha.sum() / even.sum())
    # The coefficients are the windows' combination: row k of ``shifted`` holds alpha from place k on.
    padded = np.concatenate([np.zeros(lookback - 1), alpha, np.zeros(lookback - 1)])
    shifted = np.lib.stride_tricks.sliding_window_view(padded, len(rows))[::-1]
    w = np.ascontiguousarray(shifted) @ rows
    total = np.concatenate([np.zeros((1, V.shape[1])), rows.cumsum(axis=0)])
    mean = (total[n:] - total[:lookback]) / n + middle
    return float(y.mean() - np.sum(mean * w)), w.ravel()


def _frozen_part(w: np.ndarray, window: np.ndarray, steps: int) -> np.ndarray:
    """For each step, what the features other than the close add to linear models (m, look-back, features).

    The window moves on by a row a step, and its last row is repeated.
    """
    m, look, f = w.shape
    moved = min(steps, look)
    rows = np.minimum(np.arange(moved)[:, None] + np.arange(look), look - 1)
    part = window[rows, 1:].reshape(moved, look * (f - 1)) @ w[:, :, 1:].reshape(m, look * (f - 1)).T
    return np.concatenate([part, np.repeat(part[-1:], steps - moved, axis=0)])


def follow(b: float, w: np.ndarray, window: np.ndarray, steps: int) -> np.ndarray:
    """``steps`` closes of a linear model, each fed back as the next row's close; other features stay."""
    look, f = window.shape
    w = w.reshape(1, look, f)
    closes = np.concatenate([window[:, 0], np.zeros(steps)])
    fixed, own = b + _frozen_part(w, window, steps)[:, 0], np.ascontiguousarray(w[0, :, 0])
    for s in range(steps):
        closes[look + s] = fixed[s] + closes[s : s + look] @ own
    return closes[look:]


def _inputs(member: str, W: np.ndarray, lags: int) -> np.ndarray:
    if member == "ridge_lags":
        return W[:, -lags:, 0]
    if member == "ridge_features":
        return W[:, -1, :]
    if member == "gd_window":
        return W.reshape(W.shape[0], -1)
    if member in ("drift", "ar1"):
        return W[:, -1, :1]
    raise ValueError(f"unknown member {member}")


def _products(W: np.ndarray, Wv: np.ndarray) -> np.ndarray:
    """The products of all windows (rows) with those of ``W``; ``Wv`` come after these."""
    V = np.concatenate([W[0], W[1:, -1], Wv[:, -1]])
    series = np.lib.stride_tricks.sliding_window_view(V, W.shape[1:])[:, 0]
    if np.array_equal(series[: len(W)], W) and np.array_equal(series[len(W) :], Wv):  # they share their rows
        return window_products(V, W.shape[1])[:, : len(W)]
    X = W.reshape(len(W), -1)
    return np.concatenate([X, Wv.reshape(len(Wv), X.shape[1])]) @ X.T


def _gd(W, y, Wv, yv, max_epochs: int, patience: int):
    """Gradient descent on the weights of whole windows.

    The weights are always a combination of the training windows, so the epochs run on its
    coefficients ``a`` and on the windows' products.
    """
    n, X = len(y), W.reshape(len(y), -1)
    every = np.ascontiguousarray(_products(W, Wv))
    K = every[:n]
    # Step size from the largest curvature of the loss (power iteration on X'X / n).
    seen, lam = X.sum(axis=1) / np.sqrt(X.shape[1]), 1.0
    for _ in range(30):
        a = seen / n
        reached = K @ a
        norm = np.sqrt(max(float(a @ reached), 0.0))
        if norm == 0:
            break
        seen = reached / norm
    lam += float(seen @ seen) / n
    lr = 1.0 / lam
    a, b = np.zeros(n), float(y.mean())
    best = (np.inf, a, b, 0)
    history = []
    waited = 0
    r = b - y
    for epoch in range(1, max_epochs + 1):
        a = a - lr * r / n
        b = b - lr * float(r.mean())
        p = every @ a + b
        r, rv = p[:n] - y, p[n:] - yv
        loss, mae = float((r * r).sum()) / n, float(np.abs(r).sum()) / n
        vloss = float((rv * rv).sum()) / len(rv) if len(rv) else loss
        vmae = float(np.abs(rv).sum()) / len(rv) if len(rv) else mae
        history.append((epoch, loss, vloss, mae, vmae))
        if vloss < best[0]:
            best = (vloss, a, b, epoch)
            waited = 0
        else:
            waited += 1
            if waited >= patience:
                break
    return np.concatenate([[best[2]], best[1] @ X]), history, best[3]


def fit(member: str, W: np.ndarray, y: np.ndarray, Wv: np.ndarray, yv: np.ndarray, config: dict | None = None):
    """Fit one member; returns (params, history, best_epoch). Raises on empty training data.

    ``config`` replaces some of :data:`DEFAULTS`.
    """
    if len(y) == 0:
        raise ValueError("no training samples")
    config = DEFAULTS | (config or {})
    X = _inputs(member, W, config["lags"])
    if member == "drift":
        params = np.array([float(np.mean(y - X[:, 0]))])
        history, best = [], 1
    elif member == "ar1":
        x = X[:, 0]
        if np.var(x) == 0:
            params = np.array([float(np.mean(y)), 0.0])
        else:
            slope = float(np.cov(x, y, bias=True)[0, 1] / np.var(x))
            params = np.array([float(np.mean(y) - slope * np.mean(x)), slope])
        history, best = [], 1
    elif member in ("ridge_lags", "ridge_features"):
        b, w = ridge_fit(X, y, config["ridge_penalty"])
        params = np.concatenate([[b], w])
        history, best = [], 1
    else:
        params, history, best = _gd(W, y, Wv, yv, config["max_epochs"], config["patience"])
    if not history:
        p, pv = predict(member, params, W), predict(member, params, Wv)
        r, rv = p - y, pv - yv
        history = [(
            1, float(np.mean(r * r)), float(np.mean(rv * rv)) if len(rv) else float(np.mean(r * r)),
            float(np.mean(np.abs(r))), float(np.mean(np.abs(rv))) if len(rv) else float(np.mean(np.abs(r))),
        )]
    if not np.all(np.isfinite(params)):
        raise FloatingPointError("non-finite parameters")
    return params, history, best


def predict(member: str, params: np.ndarray, W: np.ndarray) -> np.ndarray:
    """Predictions for a stack of windows (k, L, f)."""
    if len(W) == 0:
        return np.empty(0)
    X = _inputs(member, W, len(params) - 1)
    if member == "drift":
        return X[:, 0] + params[0]
    return params[0] + X @ params[1:]


def _as_linear(member: str, params: np.ndarray, look: int, f: int) -> np.ndarray:
    """A member's weights for a whole window (look-back, features)."""
    w = np.zeros((look, f))
    if member == "drift":
        w[-1, 0] = 1.0
    elif member == "ar1":
        w[-1, 0] = params[1]
    elif member == "ridge_lags":
        w[-(len(params) - 1) :, 0] = params[1:]
    elif member == "ridge_features":
        w[-1] = params[1:]
    elif member == "gd_window":
        w[:] = params[1:].reshape(look, f)
    else:
        raise ValueError(f"unknown member {member}")
    return w


def recursive_forecast(members: dict[str, np.ndarray], seed: np.ndarray, steps: int):
    """Feed the members' mean back as the next close for ``steps`` steps.

    Each step every member predicts from the same window; failing members (non-finite
    output) drop out; the window then drops its oldest row and appends a copy of its last
    row with the close replaced by the mean. Returns (means, population stds, counts).
    """
    look, steps = len(seed), max(1, steps)
    weights, first = [], []
    for m, p in members.items():
        try:
            weights.append(_as_linear(m, p, *seed.shape))
            first.append(p[0])
        except (ValueError, IndexError):  # parameters that don't fit the window
            continue
    if not weights:
        return [], [], []
    w = np.stack(weights)
    fixed, own = _frozen_part(w, seed, steps) + np.array(first), np.ascontiguousarray(w[:, :, 0])
    closes = np.concatenate([seed[:, 0], np.zeros(steps)])
    means, stds, counts = [], [], []
    for s in range(steps):
        preds = fixed[s] + own @ closes[s : s + look]
        ok = np.isfinite(preds)
        if not ok.all():
            preds, fixed, own = preds[ok], fixed[:, ok], own[ok]
            if not len(preds):
                break
        mu = preds.sum() / len(preds)
        off = preds - mu
        means.append(float(mu))
        stds.append(float(np.sqrt(off @ off / len(preds))))
        counts.append(len(preds))
        closes[look + s] = mu
    return means, stds, counts
