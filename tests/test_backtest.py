"""Forecasts judged without future data, against plain NumPy versions. All series are made up."""

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tickerframe.functions import estimators
from tickerframe.operators import updates

DAYS = [d for d in (dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(400)) if d.weekday() < 5]


def split_frame(spark, symbol, first):
    return spark.createDataFrame([(symbol, first, "test")], "symbol string, date date, part string")


def test_updated_models_equal_new_fits(spark):
    rng = np.random.default_rng(4)
    prices = pd.DataFrame(rng.normal(0, 1, (len(DAYS), 5)).cumsum(axis=0) + 80, columns=["close", "open", "high", "low", "volume"])
    prices["adj_close"], prices["volume"], prices["date"], prices["symbol"] = prices.close, np.nan, DAYS, "A"
    prices.loc[[130, 131, 150], ["close", "high"]] = np.nan
    bars = spark.createDataFrame(prices.astype("object").where(prices.notna(), None), "close double, open double, high double, low double, volume double, adj_close double, date date, symbol string")
    states = updates.first_models(bars.filter(f"date <= '{DAYS[119]}'"))
    for upto in (DAYS[140], DAYS[140], DAYS[-1]):  # the second run brings nothing new
        newer = updates.updated_models(states, bars.filter(f"date <= '{upto}'"))
        states = newer.union(states.join(newer.select("symbol"), "symbol", "left_anti")).checkpoint()
    got = updates.coefficients(states).collect()

    known = prices[["close", "open", "high", "low"]].ffill().to_numpy()
    low, width = known[:120].min(axis=0), np.ptp(known[:120], axis=0)
    W, y = estimators.windows((known - low) / width, 60)
    b, w = estimators.ridge_fit(W.reshape(len(y), -1), y, 1.0)
    assert len(got) == 1 and (got[0].samples, got[0].last_date) == (len(y), DAYS[-1])
    assert got[0].intercept == pytest.approx(b, abs=1e-8) and np.allclose(got[0].coef, w, atol=1e-8)


def test_window_products_and_fits_match_whole_windows():
    V = np.random.default_rng(5).random((150, 4))
    for lookback in (1, 7, 60):
        W, y = estimators.windows(V, lookback)
        X = W.reshape(len(y), -1)
        assert np.allclose(estimators.window_products(V[:-1], lookback), X @ X.T, rtol=1e-12)
        for found, plain in zip(estimators.ridge_fit_series(V, lookback, 0.1), estimators.ridge_fit(X, y, 0.1), strict=True):
            assert np.allclose(found, plain, atol=1e-10)


def test_window_products_take_the_memory_of_one_matrix():
    V = np.random.default_rng(6).random((600, 4))
    tracemalloc.start()
    estimators.window_products(V, 60)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.2 * 8 * len(V) ** 2


def test_window_values_match_whole_windows():
    rng = np.random.default_rng(7)
    V, w = rng.random((150, 4)), rng.random(60 * 4)
    W, y = estimators.windows(V, 60)
    assert np.allclose(estimators.window_values(0.5, w, V, 60), 0.5 + W.reshape(len(y), -1) @ w, rtol=1e-12)
