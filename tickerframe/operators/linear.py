"""One ridge-regularised linear model per symbol, its hold-out score and recursive forecast.

Fitting needs a small dense solve per symbol (L*f unknowns), so each symbol's scaled series
(at most one row per day of the period) goes to a grouped pandas task that rebuilds the
look-back windows with NumPy and solves the normal equations. Scoring stays in the JVM: a
dot product of the flattened window with the coefficients. The 252-step recursion runs
per symbol in a partition-wise pandas task over one row per symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.functions.estimators import RIDGE_PENALTY, follow, ridge_fit, windows
from tickerframe.operators.cleaning import LOOKBACK
from tickerframe.operators.metrics import regression_metrics
from tickerframe.operators.samples import latest_samples

HORIZON = 252

MODEL_SCHEMA = (
    "symbol string, intercept double, coef array<double>, lookback int, features array<string>,"
    " train_rows bigint, train_mse double"
)


def _fit_group(lookback: int, penalty: float):
    def fit(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("date")
        V = np.array(pdf["v"].tolist(), dtype="float64")
        n_train = int(pdf["n_train"].iloc[0])
        W, y = windows(V, lookback)
        X = W.reshape(len(y), lookback * V.shape[1])
        Xt, yt = X[:n_train], y[:n_train]
        b, w = ridge_fit(Xt, yt, penalty)
        resid = yt - b - Xt @ w
        return pd.DataFrame(
            {
                "symbol": [pdf["symbol"].iloc[0]],
                "intercept": [b],
                "coef": [w.tolist()],
                "lookback": [lookback],
                "features": [list(pdf["features"].iloc[0])],
                "train_rows": [n_train],
                "train_mse": [float(np.mean(resid * resid))],
            }
        )

    return fit


def train_linear(
    vectors: DataFrame, split: DataFrame, lookback: int = LOOKBACK, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit the ridge model of every symbol that has a usable split, on its training samples."""
    n_train = split.filter(F.col("part") == "train").groupBy("symbol").agg(F.count(F.lit(1)).alias("n_train"))
    clean = vectors.filter(F.forall("v", lambda x: x.isNotNull()))
    inputs = clean.join(n_train, "symbol").select("symbol", "date", "v", "features", "n_train")
    return inputs.groupBy("symbol").applyInPandas(_fit_group(lookback, penalty), MODEL_SCHEMA)


def predict_expr(x: str = "x", coef: str = "coef", intercept: str = "intercept"):
    """intercept + coef . flatten(x), evaluated in the JVM with higher-order functions."""
    prods = F.zip_with(F.flatten(F.col(x)), F.col(coef), lambda a, b: a * b)
    return F.col(intercept) + F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v)


def close_scaler(fit: DataFrame) -> DataFrame:
    """``symbol, close_min, close_range`` (a zero range read as 1)."""
    c = fit.filter(F.col("feature") == "close")
    r = F.col("data_max") - F.col("data_min")
    return c.select(
        "symbol",
        F.col("data_min").alias("close_min"),
        F.when(r == 0, F.lit(1.0)).otherwise(r).alias("close_range"),
    )


def score_holdout(holdout: DataFrame, models: DataFrame, fit: DataFrame) -> DataFrame:
    """One-step predictions on the test samples, in price units, and their error metrics."""
    j = holdout.join(models.select("symbol", "intercept", "coef"), "symbol").join(close_scaler(fit), "symbol")
    rows = j.select(
        "symbol",
        "date",
        (F.col("y") * F.col("close_range") + F.col("close_min")).alias("y"),
        (predict_expr() * F.col("close_range") + F.col("close_min")).alias("p"),
    )
    m = regression_metrics(rows, ["symbol"], constant_truth_exact_is_one=True)
    return m.select("symbol", "mse", "mae", "mape", "r2", F.col("direction_up_pct").alias("directional_accuracy"))


FORECAST_SCHEMA = "symbol string, step int, date date, price double, std double"


def recursive_paths(horizon: int):
    def run(batches):
        import datetime as dt

        import numpy as np
        import pandas as pd

        days = [dt.timedelta(days=step) for step in range(1, horizon + 1)]
        for pdf in batches:
            prices, dates = [np.empty(0)], []
            for row in pdf.itertuples(index=False):
                window, w = np.array([list(r) for r in row.x], dtype="float64"), np.asarray(row.coef, dtype="float64")
                path = follow(row.intercept, w, window, horizon)
                prices.append(np.where(np.isfinite(path), path * row.close_range + row.close_min, np.nan))
                dates += [row.last_date + day for day in days]
            steps = np.tile(np.arange(1, horizon + 1), len(pdf))
            symbols = pdf["symbol"].repeat(horizon).to_numpy()
            yield pd.DataFrame({"symbol": symbols, "step": steps, "date": dates, "price": np.concatenate(prices), "std": 0.0})

    return run


def seeds(vectors: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol the last sample's window (it omits the last bar) and the last bar date."""
    last_date = bars.groupBy("symbol").agg(F.max("date").alias("last_date"))
    return latest_samples(vectors).select("symbol", "x").join(last_date, "symbol")


def forecast_recursive(
    vectors: DataFrame, bars: DataFrame, models: DataFrame, fit: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Feed each prediction back as the next close for ``horizon`` steps; other features stay frozen.

    From a non-finite prediction on, that symbol's prices are null.
    """
    j = (
        seeds(vectors, bars)
        .join(models.select("symbol", "intercept", "coef"), "symbol")
        .join(close_scaler(fit), "symbol")
    )
    return j.mapInPandas(recursive_paths(horizon), FORECAST_SCHEMA)
