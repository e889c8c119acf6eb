"""Forecasts with a model of the caller's own: train, store, reload, score and forecast per symbol.

A model is two functions. ``fit(windows, targets)`` gets a symbol's training samples in time order,
(n, look-back, features) and (n,), all scaled, the close first; it returns anything that can be
pickled. ``predict(state, windows)`` returns one scaled close for each window. The states are
stored as bytes in a table with one row for each symbol.

A symbol whose model fails keeps its row with the error, and the others go on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.functions.estimators import windows
from tickerframe.operators.cleaning import LOOKBACK
from tickerframe.operators.linear import HORIZON, close_scaler, seeds
from tickerframe.operators.metrics import regression_metrics

Fit = Callable[[np.ndarray, np.ndarray], Any]
Predict = Callable[[Any, np.ndarray], np.ndarray]


def _samples(pdf: pd.DataFrame, lookback: int) -> tuple[np.ndarray, np.ndarray, pd.DataFrame, int]:
    """All samples of one symbol, the rows of their targets, and how many are for training."""
    pdf = pdf.sort_values("date")
    W, y = windows(np.array(pdf["v"].tolist(), dtype="float64"), lookback)
    return W, y, pdf.iloc[lookback:], int(pdf["n_train"].iloc[0])


def _inputs(vectors: DataFrame, split: DataFrame) -> DataFrame:
    n_train = split.filter("part = 'train'").groupBy("symbol").agg(F.count(F.lit(1)).alias("n_train"))
    return vectors.filter(F.forall("v", lambda x: x.isNotNull())).join(n_train, "symbol").select("symbol", "date", "v", "n_train")


def train(vectors: DataFrame, split: DataFrame, fit: Fit, lookback: int = LOOKBACK) -> DataFrame:
    """``symbol, model, error``: the pickled state of every symbol with a usable split, or why there is none."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        W, y, rows, n = _samples(pdf, lookback)
        try:
            state, error = cloudpickle.dumps(fit(W[:n], y[:n])), None
        except Exception as e:  # whatever the caller's code raises
            state, error = None, f"{type(e).__name__}: {e}"
        return pd.DataFrame({"symbol": [rows["symbol"].iloc[0]], "model": [state], "error": [error]})

    return _inputs(vectors, split).groupBy("symbol").applyInPandas(run, "symbol string, model binary, error string")


def score(vectors: DataFrame, split: DataFrame, scalers: DataFrame, models: DataFrame, predict: Predict, lookback: int = LOOKBACK) -> DataFrame:
    """Error metrics of every stored model on its symbol's test samples, in price units."""

    def run(pdf: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or model.empty:
            return pd.DataFrame(columns=["symbol", "date", "y", "p"], dtype="object")
        W, y, rows, n = _samples(pdf, lookback)
        try:
            p = np.asarray(predict(cloudpickle.loads(model["model"].iloc[0]), W[n:]), dtype="float64")
        except Exception:  # reported by the forecast
            p = np.full(len(y) - n, np.nan)
        return pd.DataFrame({"symbol": rows["symbol"].iloc[n:], "date": rows["date"].iloc[n:], "y": y[n:], "p": p})

    stored = models.filter("model IS NOT NULL").select("symbol", "model")
    tested = _inputs(vectors, split).groupBy("symbol").cogroup(stored.groupBy("symbol")).applyInPandas(
        run, "symbol string, date date, y double, p double"
    )
    priced = tested.filter("p IS NOT NULL").join(close_scaler(scalers), "symbol").select(
        "symbol", "date", *[(F.col(c) * F.col("close_range") + F.col("close_min")).alias(c) for c in ("y", "p")]
    )
    return regression_metrics(priced, ["symbol"], constant_truth_exact_is_one=True)


def forecast(
    vectors: DataFrame, bars: DataFrame, scalers: DataFrame, models: DataFrame, predict: Predict, horizon: int = HORIZON
) -> DataFrame:
    """``symbol, step, date, price, error``: every prediction is fed back as the next close.

    The other features stay as they were last. A symbol whose model can't be used, or predicts
    something that is no finite number, has one row with the error and no price.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in rows.itertuples(index=False):
            path = []
            try:
                if row.error is not None:
                    raise ValueError(row.error)
                state, window = cloudpickle.loads(row.model), np.array([list(v) for v in row.x], dtype="float64")
                for step in range(1, horizon + 1):
                    p = float(np.asarray(predict(state, window[None])).reshape(-1)[0])
                    if not np.isfinite(p):
                        raise FloatingPointError(f"prediction {p} at step {step}")
                    day = row.last_date + dt.timedelta(days=step)
                    path.append((row.symbol, step, day, p * row.close_range + row.close_min, None))
                    window = np.concatenate([window[1:], window[-1:]])
                    window[-1, 0] = p
            except Exception as e:  # whatever the caller's code raises
                path = [(row.symbol, None, None, None, row.error or f"{type(e).__name__}: {e}")]
            out += path
        return pd.DataFrame(out, columns=["symbol", "step", "date", "price", "error"]).astype({"step": "Int32"})

    inputs = seeds(vectors, bars).join(models.select("symbol", "model", "error"), "symbol").join(close_scaler(scalers), "symbol")
    # A model may be large, so a task holds one symbol's at a time.
    return inputs.groupBy("symbol").applyInPandas(run, "symbol string, step int, date date, price double, error string")


# ---- a model that needs no training: the most similar stretches of the past -------------------


def keep_windows(W: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows' rows, each once (a window starts one row after the one before it), and what followed each window."""
    return np.concatenate([W[0], W[1:, -1]]), y


def nearest_windows(state: tuple[np.ndarray, np.ndarray], W: np.ndarray, nearest: int = 5) -> np.ndarray:
    """The mean of what followed the kept windows with the smallest squared distance; ties go to the earlier ones."""
    rows, y = state
    kept = np.lib.stride_tricks.sliding_window_view(rows, W.shape[1:])[:, 0]
    distance = [np.square(kept - w).reshape(len(y), -1).sum(axis=1) for w in W]
    return np.array([y[np.argsort(d, kind="stable")[:nearest]].mean() for d in distance])
