"""Callers' models, price files of any layout and articles that name symbols. All inputs are made up."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tickerframe.functions.estimators import windows
from tickerframe.operators import own_model, samples
from tickerframe.session import written
from tickerframe.sources.price_files import import_price_files

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(200)]


def test_own_model_trains_is_stored_and_forecasts(spark):
    rows = [(s, d, float(i % 7 + k), 1.0, 2.0, 3.0, None) for k, s in enumerate("ABC") for i, d in enumerate(DAYS)]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double, open double, high double, low double, volume double")
    bars = bars.filter("symbol <> 'B' OR date > '2024-01-04'")  # B starts with a high close, so its model fails
    scalers = samples.minmax_fit(bars)
    vectors = samples.scaled_vectors(bars, scalers)
    split = samples.chrono_split(vectors)

    def fit(W, y):
        if W[0, 0, 0] > 2.5 / 6:
            raise RuntimeError("no weeks today")
        return {"week": 7}

    def predict(state, W):
        return W[:, -state["week"], 0]

    models = own_model.train(vectors, split, fit)
    stored = written(models, "test-own-models")
    assert {r.symbol: r.error for r in stored.collect()} == {"A": None, "B": "RuntimeError: no weeks today", "C": None}
    got = own_model.forecast(vectors, bars, scalers, stored, predict, horizon=10).orderBy("symbol", "step").toPandas()
    before = own_model.forecast(vectors, bars, scalers, models, predict, horizon=10).orderBy("symbol", "step").toPandas()
    pd.testing.assert_frame_equal(got, before)
    # The window omits the last bar, so the first step repeats it.
    expected = [float((199 + s) % 7) for s in range(10)]
    assert got[got.symbol == "A"].price.tolist() == pytest.approx(expected)
    assert got[got.symbol == "C"].price.tolist() == pytest.approx([x + 2 for x in expected])
    assert got[got.symbol == "A"].date.tolist() == [DAYS[-1] + dt.timedelta(days=s) for s in range(1, 11)]
    assert got[got.symbol == "B"].error.tolist() == ["RuntimeError: no weeks today"]
    scores = own_model.score(vectors, split, scalers, stored, predict).collect()
    assert {r.symbol for r in scores} == {"A", "C"} and all(r.mse == pytest.approx(0) for r in scores)


def test_nearest_windows():
    kept = np.array([[0.0], [1.0], [1.0], [5.0]])[:, :, None]
    state = own_model.keep_windows(kept, np.array([10.0, 20.0, 30.0, 40.0]))
    assert own_model.nearest_windows(state, np.array([[[1.0]], [[6.0]]]), nearest=1).tolist() == [20.0, 40.0]
    assert own_model.nearest_windows(state, np.array([[[0.9]]]), nearest=3).tolist() == [20.0]


def test_kept_windows_take_no_more_room_than_their_rows():
    V = np.random.default_rng(3).random((300, 5))
    W, y = windows(V, 60)
    state = own_model.keep_windows(W, y)
    assert sum(x.nbytes for x in state) <= V.nbytes + y.nbytes
    whole = [np.square(W.reshape(len(W), -1) - w.ravel()).sum(axis=1) for w in W[:3]]
    assert own_model.nearest_windows(state, W[:3]).tolist() == [y[np.argsort(d, kind="stable")[:5]].mean() for d in whole]


FILES = {
    "ISO": "Date,Open,High,Low,Close,Adj Close,Volume\n2024-02-01,1,2,0.5,1.5,1.4,100\n2024-02-02,,x,nan,2.5,2.4,\n",
    "DAYFIRST": "\ufefftrade date,close,note\r\n01/02/2024,1.5,\"a, b\"\r\n31/02/2024,9,no such day\r\n2/2/2024,2.5,\r\n",
    "TIMES": "volume,date,ADJ CLOSE,close\n100,2024-02-01T00:00:00,1.4,1.5\n,2024-02-02 00:00:00+00:00,2.4,2.5\nbad row\n",
    "LAST": "Update,Last Close,Adj Close\n2024-02-01,7,1.4\n2024-02-01,1.5,1.4\n2024-02-02,2.5,2.4",
    "BOTH": "date,Date,close\nx,2024-02-01,1.5\nx,2024-02-02,2.5\n",
    "NODATE": "day,close\n2024-02-01,1\n", "NOCLOSE": "Date,open\n2024-02-01,1\n", "EMPTY": "", "MISSING": None,
}


def test_price_files_of_any_layout(spark):
    files = spark.createDataFrame(list(FILES.items()), "symbol string, content string")
    bars, rejected = import_price_files(files)
    got = {(r.symbol, str(r.date)): r for r in bars.collect()}
    assert {k: r.close for k, r in got.items()} == {
        (s, d): c for s in ("ISO", "DAYFIRST", "TIMES", "LAST", "BOTH") for d, c in (("2024-02-01", 1.5), ("2024-02-02", 2.5))
    }
    assert tuple(got["ISO", "2024-02-01"])[2:] == (1, 2, 0.5, 1.5, 1.4, 100)
    assert tuple(got["ISO", "2024-02-02"])[2:] == (None, None, None, 2.5, 2.4, None)
    assert got["TIMES", "2024-02-01"].adj_close == got["LAST", "2024-02-01"].adj_close == 1.4
    assert {r.symbol: r.reason for r in rejected.collect()} == {
        "NODATE": "no date column", "NOCLOSE": "no close column", "EMPTY": "no rows", "MISSING": "no rows"
    }
