"""Samples, the per-symbol ridge model and the ensemble, checked against NumPy brute force."""

import datetime as dt

import numpy as np
import pytest

from tickerframe.functions import estimators
from tickerframe.operators import ensemble, linear, samples

L = 60


def _bars(spark, n_by_symbol, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    d0 = dt.date(2023, 1, 2)
    for sym, n in n_by_symbol.items():
        close = 100 + np.cumsum(rng.normal(0, 1, n))
        for i in range(n):
            c = float(close[i])
            rows.append((sym, d0 + dt.timedelta(days=i), c + 0.1, c + 1, c - 1, c, None, float(1e6 + i)))
    return spark.createDataFrame(
        rows,
        "symbol string, date date, open double, high double, low double, close double, adj_close double, volume double",
    )


@pytest.fixture(scope="module")
def model_inputs(spark):
    # 134 rows give 74 samples (59 train: dropped); 135 rows give 75 (60 train, 15 test: kept).
    bars = _bars(spark, {"SHORT": 134, "EDGE": 135, "LONG": 300})
    rows = samples.model_rows(bars)
    fit = samples.minmax_fit(rows)
    vectors = samples.scaled_vectors(rows, fit)
    smp = samples.lookback_samples(vectors)
    split = samples.chrono_split(vectors)
    return bars, rows, fit, vectors, smp, split


def test_split_boundary(model_inputs):
    *_, split = model_inputs
    parts = {(r.symbol, r.part): r.n for r in split.groupBy("symbol", "part").count().withColumnRenamed("count", "n").collect()}
    assert ("SHORT", "train") not in parts
    assert parts[("EDGE", "train")] == 60 and parts[("EDGE", "test")] == 15


def test_samples_are_previous_rows(model_inputs):
    bars, rows, fit, vectors, smp, split = model_inputs
    v = {r.date: r.v for r in vectors.filter("symbol = 'LONG'").collect()}
    dates = sorted(v)
    s = smp.filter("symbol = 'LONG'").orderBy("date").first()
    assert s.date == dates[L]
    assert [list(x) for x in s.x] == [list(v[d]) for d in dates[:L]]
    assert s.y == v[dates[L]][0]


def test_ridge_matches_numpy_and_forecast_recursion(model_inputs):
    bars, rows, fit, vectors, smp, split = model_inputs
    models = linear.train_linear(vectors, split).collect()
    m = {r.symbol: r for r in models}
    assert set(m) == {"EDGE", "LONG"}
    V = np.array([r.v for r in vectors.filter("symbol = 'LONG'").orderBy("date").collect()])
    W, y = estimators.windows(V, L)
    X = W.reshape(len(y), -1)
    n_train = int(np.floor(len(y) * 0.8))
    Xt, yt = X[:n_train], y[:n_train]
    # Brute force: solve the penalised normal equations with an explicit unpenalised intercept.
    A = np.hstack([np.ones((n_train, 1)), Xt])
    P = 0.001 * np.eye(A.shape[1])
    P[0, 0] = 0.0
    beta = np.linalg.solve(A.T @ A + P, A.T @ yt)
    assert m["LONG"].intercept == pytest.approx(beta[0], rel=1e-6, abs=1e-8)
    assert np.allclose(m["LONG"].coef, beta[1:], rtol=1e-5, atol=1e-7)

    fc = linear.forecast_recursive(vectors, rows, linear.train_linear(vectors, split), fit, horizon=5)
    got = [r.price for r in fc.filter("symbol = 'LONG'").orderBy("step").collect()]
    lo, hi = V[:, 0].min(), V[:, 0].max()
    close = np.array([r.close for r in rows.filter("symbol = 'LONG'").orderBy("date").collect()])
    lo, rng = close.min(), close.max() - close.min()
    window = X[-1].reshape(L, -1).copy()
    want = []
    for _ in range(5):
        p = beta[0] + window.ravel() @ beta[1:]
        want.append(p * rng + lo)
        new = window[-1].copy()
        new[0] = p
        window = np.vstack([window[1:], new])
    assert np.allclose(got, want, rtol=1e-6)


def test_score_holdout_in_price_units(model_inputs):
    bars, rows, fit, vectors, smp, split = model_inputs
    models = linear.train_linear(vectors, split)
    got = {r.symbol: r for r in linear.score_holdout(samples.holdout_samples(vectors), models, fit).collect()}
    m = {r.symbol: r for r in models.collect()}["LONG"]
    V = np.array([r.v for r in vectors.filter("symbol = 'LONG'").orderBy("date").collect()])
    W, y = estimators.windows(V, L)
    X = W.reshape(len(y), -1)
    n_train = int(np.floor(len(y) * 0.8))
    close = np.array([r.close for r in rows.filter("symbol = 'LONG'").orderBy("date").collect()])
    lo, rng = close.min(), close.max() - close.min()
    p = (m.intercept + X[n_train:] @ np.array(m.coef)) * rng + lo
    t = y[n_train:] * rng + lo
    assert got["LONG"].mse == pytest.approx(np.mean((p - t) ** 2), rel=1e-6)
    assert got["LONG"].mae == pytest.approx(np.mean(np.abs(p - t)), rel=1e-6)


def test_ensemble_store_round_trip_and_failures(spark, model_inputs, tmp_path):
    bars, rows, fit, vectors, smp, split = model_inputs
    models = ensemble.train_ensemble(vectors, split, members=["drift", "ar1", "ridge_lags", "gd_window", "no_such"])
    got = {(r.symbol, r.member): r.status for r in models.collect()}
    assert got[("LONG", "no_such")] == "failed"
    assert got[("LONG", "ridge_lags")] == "ok"
    path = str(tmp_path / "store")
    ensemble.store_models(models, fit, path)
    reloaded, scalers = ensemble.load_models(spark, path)
    check = ensemble.round_trip_check(models, reloaded, samples.latest_samples(vectors)).collect()
    assert check and all(r.same for r in check)
    hist = ensemble.training_history(models).filter("member = 'gd_window' AND symbol = 'LONG'").collect()
    assert len(hist) >= 1 and sum(r.is_best for r in hist) == 1
    fc = ensemble.forecast_ensemble(models, vectors, rows, fit, horizon=3).filter("symbol = 'LONG'").collect()
    assert [r.step for r in sorted(fc, key=lambda r: r.step)] == [1, 2, 3]
    assert all(r.members == 4 and r.std >= 0 for r in fc)


def test_model_reuse_decisions(spark, model_inputs):
    bars, rows, fit, vectors, smp, split = model_inputs
    stored = ensemble.train_ensemble(vectors, split, members=["drift", "ar1"])
    req = stored.select(*ensemble.MODEL_KEY)
    changed = req.filter("member = 'ar1'").withColumn("lookback", req.lookback + 1)
    out = {(r.symbol, r.member, r.lookback): (r.action, r.reason)
           for r in ensemble.model_reuse(stored, req.filter("member = 'drift'").unionByName(changed)).collect()}
    assert out[("LONG", "drift", 60)] == ("reuse", "match")
    assert out[("LONG", "ar1", 61)] == ("train", "key_changed")


def test_recursive_mean_feeds_back():
    members = {"drift": np.array([0.1]), "ar1": np.array([0.0, 1.0])}
    seed = np.zeros((3, 1))
    means, stds, counts = estimators.recursive_forecast(members, seed, 2)
    # Step 1: drift 0.1, ar1 0.0 -> mean 0.05, deviation 0.05; step 2 starts from 0.05.
    assert means == pytest.approx([0.05, 0.1]) and stds == pytest.approx([0.05, 0.05]) and counts == [2, 2]


def test_non_finite_prediction_keeps_all_steps(spark, model_inputs):
    bars, rows, fit, vectors, smp, split = model_inputs
    schema = "symbol string, intercept double, coef array<double>"
    models = spark.createDataFrame([("LONG", 1e308, [1e308] * (L * 5))], schema)
    got = linear.forecast_recursive(vectors, rows, models, fit, horizon=4).orderBy("step").collect()
    assert [r.step for r in got] == [1, 2, 3, 4] and all(r.price is None for r in got)


def test_stored_models_are_reused_and_only_missing_ones_trained(spark, tmp_path):
    from tickerframe.plans import nightly

    bars, store = _bars(spark, {"OLD": 300, "NEW": 200}).checkpoint(), str(tmp_path / "models")
    nightly.store_models(spark, bars.filter("symbol = 'OLD' AND date < '2023-09-01'"), store)

    def run():
        got = nightly.forecast_from_store(spark, bars, store, horizon=3).collect()
        return {(r.symbol, r.step): r.price for r in got}, {r.symbol: r.model_source for r in got}

    first, sources = run()
    again, later = run()
    assert sources == {"OLD": "reused", "NEW": "trained"} and later == {"OLD": "reused", "NEW": "reused"}
    assert first == again and len(first) == 6


def test_second_run_trains_nothing_and_a_new_lookback_retrains(spark, tmp_path):
    from tickerframe.plans.jobs import train_missing

    rows = samples.model_rows(_bars(spark, {"LONG": 300}))
    vectors = samples.scaled_vectors(rows, samples.minmax_fit(rows)).checkpoint()

    def actions(lookback):
        return {(r.action, r.reason) for r in train_missing(spark, vectors, str(tmp_path / "store"), lookback).collect()}

    assert actions(60) == {("train", "not_stored")}
    assert actions(60) == {("reuse", "match")}
    assert actions(50) == {("train", "key_changed")}


def test_gradient_descent_on_window_products_equals_plain_steps():
    """Its epochs run on the products of windows; the weights are those of plain gradient descent."""
    V = np.random.default_rng(6).random((200, 3))
    W, y = estimators.windows(V, 10)
    for part in (slice(0, 150), slice(0, 150, 2)):  # neighbours, and windows that are not
        X, t = W[part].reshape(len(y[part]), -1), y[part]
        params, history, best = estimators.fit("gd_window", W[part], t, W[150:], y[150:])
        products = estimators._products(W[part], W[150:])
        assert np.allclose(products, np.concatenate([X, W[150:].reshape(len(y) - 150, -1)]) @ X.T)
        v = np.ones(X.shape[1]) / np.sqrt(X.shape[1])
        for _ in range(30):
            v = X.T @ (X @ v)
            v /= np.linalg.norm(v)
        rate, w, b = 1 / (v @ X.T @ (X @ v) / len(t) + 1), np.zeros(X.shape[1]), t.mean()
        for _ in range(best):
            r = X @ w + b - t
            w, b = w - rate * X.T @ r / len(t), b - rate * r.mean()
        assert np.allclose(params, [b, *w], atol=1e-10)


def test_inputs_that_are_used_several_times_are_stored(spark, sf0001, capsys):
    """Rows, scalers and vectors are read back, not filled again by each use."""
    from tickerframe.plans import jobs

    for df in jobs._stored_inputs(spark, sf0001):
        df.explain()
        assert "Window" not in capsys.readouterr().out


def test_first_states_fill_the_rows_once(spark, capsys):
    from tickerframe.operators import updates

    updates.first_models(_bars(spark, {"LONG": 150})).explain()
    assert "Window" not in capsys.readouterr().out


def test_members_missing_together_are_trained_in_one_pass(spark, tmp_path, monkeypatch):
    from tickerframe.plans.jobs import train_missing

    train, passes = ensemble.train_ensemble, []
    monkeypatch.setattr(ensemble, "train_ensemble", lambda *args: passes.append(sorted(args[3])) or train(*args))
    rows = samples.model_rows(_bars(spark, {"LONG": 300, "EDGE": 200}))
    vectors = samples.scaled_vectors(rows, samples.minmax_fit(rows)).checkpoint()
    decided = train_missing(spark, vectors, str(tmp_path / "store"))
    assert passes == [sorted(estimators.MEMBERS)] and decided.filter("action = 'train'").count() == 10


def test_holdout_windows_are_cut_from_the_rows_they_need(model_inputs, capsys):
    vectors, smp, split = model_inputs[3:]
    holdout = samples.holdout_samples(vectors)
    expected = smp.join(split.filter("part = 'test'").select("symbol", "date"), ["symbol", "date"])
    assert sorted(holdout.collect()) == sorted(expected.select(*holdout.columns).collect())
    holdout.explain()
    steps = capsys.readouterr().out.split("collect_list")[-1].split("row_number")[0]
    assert "Filter" in steps  # between numbering the rows and cutting windows
