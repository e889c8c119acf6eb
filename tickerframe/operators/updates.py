"""Linear models that take in new bars without training on the history again.

The normal equations of a look-back model hold sums over all windows. Windows overlap, so these
sums follow from few numbers: the products of rows that lie 0 to L days apart, and the first and
last L rows. That state is all a stored model needs, its size doesn't grow with the history, and
the updated model is the one that a new fit on all samples would give.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.operators.cleaning import LOOKBACK
from tickerframe.operators.samples import FEATURES, minmax_fit, model_rows, scaled_vectors
from tickerframe.session import written

PENALTY = 1.0
STATE = (
    "symbol string, features array<string>, low array<double>, width array<double>, samples bigint, last_date date,"
    " products array<double>, total array<double>, first_rows array<double>, last_rows array<double>"
)


def add_rows(state: dict, rows: np.ndarray, lookback: int) -> dict:
    """The state after ``rows`` (scaled); each of them ends one more sample."""
    f, m = rows.shape[1], len(rows)
    series = np.concatenate([state["last_rows"], rows])
    products = np.stack([series[:m].T @ series[k : k + m] for k in range(lookback + 1)])
    return state | {
        "samples": state["samples"] + m, "products": state["products"] + products,
        "total": state["total"] + series[:m].sum(axis=0), "last_rows": series[-lookback:].reshape(lookback, f),
    }


def new_state(rows: np.ndarray, lookback: int) -> dict:
    """The state of a series with more than ``lookback`` rows."""
    f = rows.shape[1]
    first = rows[:lookback]
    empty = {"samples": 0, "products": np.zeros((lookback + 1, f, f)), "total": np.zeros(f), "first_rows": first, "last_rows": first}
    return add_rows(empty, rows[lookback:], lookback)


def solve(state: dict, lookback: int, penalty: float) -> tuple[float, np.ndarray]:
    """Intercept and weights of the ridge model on all samples so far."""
    n, products, first, last = (state[k] for k in ("samples", "products", "first_rows", "last_rows"))
    f = first.shape[1]

    def moved(lag: int) -> np.ndarray:
        """For each place in the window: what its sum has gained and lost against the first place."""
        steps = [last[: lookback - lag, :, None] * last[lag:, None, :] - first[: lookback - lag, :, None] * first[lag:, None, :]]
        return np.cumsum(np.concatenate([np.zeros((1, f, f)), *steps]), axis=0)

    squares = np.zeros((lookback, f, lookback, f))
    target = np.zeros((lookback, f))
    for lag in range(lookback + 1):
        sums = products[lag] + moved(lag)
        for at in range(lookback - lag):
            squares[at, :, at + lag, :] = sums[at]
            squares[at + lag, :, at, :] = sums[at].T
        if lag:
            target[lookback - lag] = sums[lookback - lag][:, 0]
    shift = np.cumsum(np.concatenate([np.zeros((1, f)), last - first]), axis=0)
    mean = ((state["total"] + shift[:lookback]) / n).ravel()
    y = (state["total"][0] + shift[lookback, 0]) / n
    matrix = squares.reshape(lookback * f, -1) - n * np.outer(mean, mean) + penalty * np.eye(lookback * f)
    w = np.linalg.solve(matrix, target.ravel() - n * mean * y)
    return float(y - mean @ w), w


def _row(state: dict) -> dict:
    return {k: v.ravel().tolist() if isinstance(v, np.ndarray) else v for k, v in state.items()}


def _state(row: dict, lookback: int) -> dict:
    f = len(row["features"])
    shapes = {"products": (lookback + 1, f, f), "total": (f,), "first_rows": (lookback, f), "last_rows": (lookback, f)}
    return row | {k: np.array(row[k], dtype="float64").reshape(shape) for k, shape in shapes.items()}


def first_models(bars: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """The states of all symbols with enough history: filled bars, scaled by their own minima and ranges."""
    rows = written(model_rows(bars, lookback=lookback), "model_rows")
    scalers = written(minmax_fit(rows), "model_scalers")
    parts = F.sort_array(F.collect_list(F.struct("position", "data_min", "data_max")))
    width = F.transform("s", lambda x: F.when(x["data_max"] == x["data_min"], 1.0).otherwise(x["data_max"] - x["data_min"]))
    wide = scalers.groupBy("symbol").agg(parts.alias("s")).select("symbol", F.col("s.data_min").alias("low"), width.alias("width"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        if len(pdf) <= lookback:
            return pd.DataFrame([], columns=[c.split()[0] for c in STATE.split(", ")])
        state = new_state(np.array(pdf["v"].tolist(), dtype="float64"), lookback)
        kept = {c: pdf[c].iloc[0] for c in ("symbol", "features", "low", "width")}
        return pd.DataFrame([_row(kept | state | {"last_date": pdf["date"].iloc[-1]})])

    return scaled_vectors(rows, scalers).join(wide, "symbol").groupBy("symbol").applyInPandas(run, STATE)


def updated_models(states: DataFrame, bars: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """The states of the symbols that have bars after their ``last_date``, with those bars taken in.

    Earlier bars have been applied and are passed over, so a rerun changes nothing. A missing value
    is the symbol's latest earlier one; scalers stay, so values may leave 0 to 1.
    """
    last = states.select("symbol", "last_date")
    new = bars.join(last, "symbol").filter("date > last_date").select("symbol", "date", *[F.col(c).cast("double") for c in FEATURES])

    def run(stored: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or pdf.empty:
            return stored.iloc[:0]
        state, pdf = _state(stored.iloc[0].to_dict(), lookback), pdf.sort_values("date")
        rows = (pdf[list(state["features"])].to_numpy(dtype="float64") - state["low"]) / state["width"]
        filled = pd.DataFrame(np.concatenate([state["last_rows"][-1:], rows])).ffill().to_numpy()[1:]
        return pd.DataFrame([_row(add_rows(state, filled, lookback) | {"last_date": pdf["date"].iloc[-1]})])

    return states.groupBy("symbol").cogroup(new.groupBy("symbol")).applyInPandas(run, STATE)


def coefficients(states: DataFrame, penalty: float = PENALTY, lookback: int = LOOKBACK) -> DataFrame:
    """``symbol, intercept, coef, samples, last_date`` of every stored model, in scaled units."""

    def run(batches):
        for batch in batches:
            rows = []
            for row in batch.to_dict("records"):
                b, w = solve(_state(row, lookback), lookback, penalty)
                rows.append((row["symbol"], b, w.tolist(), row["samples"], row["last_date"]))
            yield pd.DataFrame(rows, columns=["symbol", "intercept", "coef", "samples", "last_date"])

    return states.mapInPandas(run, "symbol string, intercept double, coef array<double>, samples bigint, last_date date")
