"""From the feature table to one result per symbol, the ranking and the report tables.

``analyze_symbols`` runs one grouped pandas task per symbol over its scaled feature series
(bounded by the days of the period): it cuts look-back windows, splits them in time order,
fits a single ridge model or the five-member ensemble, scores the held-out windows in
price units and forecasts ``horizon`` steps by feeding predictions back. One symbol's
failure is reported in its ``status`` and never stops the others.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.functions import estimators
from tickerframe.operators.cleaning import LOOKBACK
from tickerframe.operators.ranking import first_listing

HORIZON = 252
TRAIN_RATIO = 0.8
MIN_TEST = 10
EPSILON = 2.220446049250313e-16

RESULT_SCHEMA = (
    "symbol string, mode string, status string, n_features int, last_date date,"
    " current_price double, predicted_price double, predicted_std double, return_pct double,"
    " metrics struct<mse: double, mae: double, mape: double, r2: double, directional_accuracy: double>,"
    " forecast_dates array<date>, forecast_prices array<double>, forecast_std array<double>,"
    " history array<struct<member: string, epoch: int, loss: double, val_loss: double>>, error string"
)


def _metrics(y, p, constant_truth_exact_is_one=True):
    import numpy as np

    e = p - y
    sse = float(np.sum(e * e))
    sst = float(np.sum((y - y.mean()) ** 2))
    if sst == 0:
        r2 = (1.0 if sse == 0 else 0.0) if constant_truth_exact_is_one else 0.0
    else:
        r2 = 1.0 - sse / sst
    if len(y) > 1:
        da = 100.0 * float(np.mean((np.diff(y) > 0) == (np.diff(p) > 0)))
    else:
        da = None
    return {
        "mse": float(np.mean(e * e)),
        "mae": float(np.mean(np.abs(e))),
        "mape": float(np.mean(np.abs(e) / np.maximum(np.abs(y), EPSILON))),
        "r2": r2,
        "directional_accuracy": da,
    }


def _analyze_group(mode: str, lookback: int, ratio: float, min_test: int, horizon: int):
    def analyze(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("date")
        symbol = pdf["symbol"].iloc[0]
        last_date = pdf["date"].iloc[-1]
        out = {
            "symbol": symbol, "mode": mode, "status": "ok", "n_features": int(pdf["n_features"].iloc[0]),
            "last_date": last_date, "current_price": float(pdf["close"].iloc[-1]),
            "predicted_price": None, "predicted_std": None, "return_pct": None, "metrics": None,
            "forecast_dates": [], "forecast_prices": [], "forecast_std": [], "history": [], "error": None,
        }
        try:
            lo, rng = float(pdf["close_min"].iloc[0]), float(pdf["close_range"].iloc[0])
            # An array of numbers can't hold a None, so only others are searched for one.
            ok = pdf["v"].map(lambda v: v is not None and (getattr(v, "dtype", object) != object or all(x is not None for x in v)))
            V = np.array(pdf.loc[ok, "v"].tolist(), dtype="float64")
            n = max(0, len(V) - lookback)
            n_train = int(np.floor(n * ratio))
            if n_train < lookback or n - n_train < min_test:
                out["status"], out["error"] = "bad_split", f"{n} samples are too few"
                return pd.DataFrame([out])
            yt, yv = np.split(V[lookback:, 0], [n_train])
            members = ["ridge_window"] if mode == "single" else estimators.MEMBERS
            if mode != "single":
                Wt, Wv = np.split(estimators.windows(V, lookback)[0], [n_train])
            fitted = {}
            per_member = []
            for m in members:
                try:
                    if m == "ridge_window":
                        b, w = estimators.ridge_fit_series(V, lookback, estimators.RIDGE_PENALTY, n_train)
                        params = np.concatenate([[b], w])
                        fitted_part, pred = np.split(estimators.window_values(b, w, V, lookback), [n_train])
                        epochs = [(1, np.mean((fitted_part - yt) ** 2), np.mean((pred - yv) ** 2))]
                    else:
                        params, epochs, _ = estimators.fit(m, Wt, yt, Wv, yv)
                        pred = estimators.predict(m, params, Wv)
                    if not np.all(np.isfinite(pred)):
                        raise FloatingPointError("non-finite prediction")
                    fitted[m] = params
                    out["history"] += [{"member": m, "epoch": e, "loss": float(a), "val_loss": float(v)} for e, a, v, *_ in epochs]
                    per_member.append(_metrics(yv * rng + lo, pred * rng + lo, mode == "single"))
                except Exception as e:  # the other members go on
                    out["error"] = f"{m}: {type(e).__name__}: {e}"
            if not fitted:
                out["status"] = "no_model"
                return pd.DataFrame([out])
            out["metrics"] = {k: (None if all(d[k] is None for d in per_member)
                                  else float(np.mean([d[k] for d in per_member if d[k] is not None])))
                              for k in per_member[0]}
            seed = V[-lookback - 1 : -1]
            if mode == "single":
                path = estimators.follow(fitted["ridge_window"][0], fitted["ridge_window"][1:], seed, horizon)
                finite = np.isfinite(path)
                means = path[: len(path) if finite.all() else finite.argmin()].tolist()
                stds = [0.0] * len(means)
            else:
                means, stds, _ = estimators.recursive_forecast(fitted, seed, horizon)
            if not means:
                out["status"], out["error"] = "no_forecast", "no finite prediction"
                return pd.DataFrame([out])
            prices = [m * rng + lo for m in means]
            out["forecast_prices"] = prices
            out["forecast_std"] = [s * rng for s in stds]
            out["forecast_dates"] = [last_date + dt.timedelta(days=i) for i in range(1, len(prices) + 1)]
            out["predicted_price"] = prices[-1]
            out["predicted_std"] = out["forecast_std"][-1]
            cur = out["current_price"]
            if cur == 0:
                out["status"], out["error"] = "zero_price", "the last price is 0"
            else:
                out["return_pct"] = 100.0 * (prices[-1] - cur) / cur
        except Exception as e:
            out["status"], out["error"] = "error", f"{type(e).__name__}: {e}"
        return pd.DataFrame([out])

    return analyze


def analyze_symbols(
    vectors: DataFrame,
    mode: str = "single",
    lookback: int = LOOKBACK,
    ratio: float = TRAIN_RATIO,
    min_test: int = MIN_TEST,
    horizon: int = HORIZON,
) -> DataFrame:
    """One nested result per symbol: status, metrics, forecast dates, prices and deviations.

    ``vectors`` is the output of :func:`tickerframe.plans.features.feature_vectors`; when it
    is partitioned by symbol the grouped task runs on it without another shuffle.
    """
    if mode not in ("single", "ensemble"):
        raise ValueError("mode must be 'single' or 'ensemble'")
    n_features = F.size("features").alias("n_features")  # their names would be sent with every day
    inputs = vectors.select("symbol", "date", "v", n_features, "close", "close_min", "close_range")
    return inputs.groupBy("symbol").applyInPandas(
        _analyze_group(mode, lookback, ratio, min_test, horizon), RESULT_SCHEMA
    )


def run_summary(universe: DataFrame, bars: DataFrame, gate: DataFrame, split: DataFrame) -> DataFrame:
    """Each universe symbol's outcome: no_data, too_short, bad_split or ok."""
    syms = universe.select("symbol").distinct()
    has_bars = bars.select("symbol").distinct().withColumn("has_bars", F.lit(True))
    kept = gate.select("symbol", "kept")
    in_split = split.select("symbol").distinct().withColumn("in_split", F.lit(True))
    j = syms.join(has_bars, "symbol", "left").join(kept, "symbol", "left").join(in_split, "symbol", "left")
    status = (
        F.when(F.col("has_bars").isNull(), F.lit("no_data"))
        .when(~F.coalesce(F.col("kept"), F.lit(False)), F.lit("too_short"))
        .when(F.col("in_split").isNull(), F.lit("bad_split"))
        .otherwise(F.lit("ok"))
    )
    return j.select("symbol", status.alias("status"))


#: The stage of a run in which an analysis status arises.
STAGES = {"bad_split": "samples", "no_model": "training", "no_forecast": "forecast", "zero_price": "forecast", "error": "training"}


def run_outcomes(universe: DataFrame, bars: DataFrame, results: DataFrame) -> DataFrame:
    """``symbol, stage, reason`` for every universe symbol: how far it came in a run, and why no further.

    The stages are ``prices``, ``history``, ``samples``, ``training``, ``forecast`` and, for symbols
    with a forecast, ``done``.
    """
    known = bars.groupBy("symbol").agg(F.count("close").alias("closes"))
    stage = F.coalesce(F.create_map(*[F.lit(x) for pair in STAGES.items() for x in pair])[F.col("status")], F.lit("done"))
    found = universe.select("symbol").distinct().join(known, "symbol", "left").join(results.select("symbol", "status", "error"), "symbol", "left")
    return found.select(
        "symbol",
        F.when(F.col("closes").isNull(), "prices").when(F.col("status").isNull(), "history").otherwise(stage).alias("stage"),
        F.when(F.col("closes").isNull(), "no price bars")
        .when(F.col("status").isNull(), F.concat(F.col("closes").cast("string"), F.lit(" closes are too few")))
        .otherwise(F.col("error")).alias("reason"),
    )


def price_path(bars: DataFrame, forecast: DataFrame) -> DataFrame:
    """History then forecast as one labelled series per symbol; the last history date is marked."""
    hist = bars.filter(F.col("close").isNotNull()).select(
        "symbol", "date", F.lit("history").alias("kind"), F.col("close").alias("price"),
        F.lit(None).cast("double").alias("std"),
    )
    last = hist.groupBy("symbol").agg(F.max("date").alias("last_history_date"))
    fc = forecast.select("symbol", "date", F.lit("forecast").alias("kind"), "price", "std")
    out = hist.unionByName(fc).join(last, "symbol")
    return out.select(
        "symbol", "date", "kind", "price", "std", (F.col("date") == F.col("last_history_date")).alias("is_last_history"),
        "last_history_date",
    )


def with_names(results: DataFrame, universe: DataFrame) -> DataFrame:
    """Attach each symbol's universe name and position (symbols outside the universe are kept)."""
    return results.join(first_listing(universe), "symbol", "left")


def run_id_now() -> str:
    """The start time and a random part, so that runs of the same second stay apart."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
