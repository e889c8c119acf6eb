"""Per-symbol model ensembles: training, history, catalog, storage, reuse and forecasting.

A model table has one row per (symbol, member) with the flat parameter vector, the
look-back, the feature list, the configuration and the per-epoch history. Training is one
grouped pandas task per symbol over its scaled series (bounded by the days of the period);
forecasting is a partition-wise task over one row per symbol holding its members and seed
window. The table is plain Parquet, so storing and reloading is a write and a read.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.functions import estimators
from tickerframe.operators.cleaning import LOOKBACK
from tickerframe.operators.linear import close_scaler, seeds

HORIZON = 252
MODEL_KEY = ["symbol", "member", "lookback", "features", "config"]

HISTORY_TYPE = "array<struct<epoch: int, loss: double, val_loss: double, mae: double, val_mae: double>>"
MODEL_SCHEMA = (
    "symbol string, member string, lookback int, features array<string>, config string,"
    " params array<double>, n_params int, best_epoch int, train_rows bigint, val_rows bigint,"
    f" val_mse double, history {HISTORY_TYPE}, status string, error string"
)


def default_config() -> str:
    return json.dumps(estimators.DEFAULTS, sort_keys=True)


def _train_group(lookback: int, members: list[str], config: str):
    def train(pdf):
        import numpy as np
        import pandas as pd

        from_est = estimators
        pdf = pdf.sort_values("date")
        V = np.array(pdf["v"].tolist(), dtype="float64")
        n_train = int(pdf["n_train"].iloc[0])
        W, y = from_est.windows(V, lookback)
        Wt, yt, Wv, yv = W[:n_train], y[:n_train], W[n_train:], y[n_train:]
        rows = []
        for m in members:
            base = {
                "symbol": pdf["symbol"].iloc[0], "member": m, "lookback": lookback,
                "features": list(pdf["features"].iloc[0]), "config": config,
                "train_rows": len(yt), "val_rows": len(yv),
            }
            try:
                params, history, best = from_est.fit(m, Wt, yt, Wv, yv, json.loads(config))
                pv = from_est.predict(m, params, Wv)
                val = float(np.mean((pv - yv) ** 2)) if len(yv) else None
                rows.append({**base, "params": params.tolist(), "n_params": len(params), "best_epoch": best,
                             "val_mse": val, "history": [dict(zip(["epoch", "loss", "val_loss", "mae", "val_mae"], h)) for h in history],
                             "status": "ok", "error": None})
            except Exception as exc:  # a failing member is isolated, the others still train
                rows.append({**base, "params": None, "n_params": 0, "best_epoch": None, "val_mse": None,
                             "history": [], "status": "failed", "error": f"{type(exc).__name__}: {exc}"})
        return pd.DataFrame(rows)

    return train


def train_ensemble(
    vectors: DataFrame,
    split: DataFrame,
    lookback: int = LOOKBACK,
    members: list[str] = estimators.MEMBERS,
    config: str | None = None,
) -> DataFrame:
    """Fit every member on each symbol's training samples; the test samples validate.

    ``config`` is a JSON object with any of the settings in
    :data:`tickerframe.functions.estimators.DEFAULTS`; it is stored with the models.
    """
    config = config or default_config()
    n_train = split.filter(F.col("part") == "train").groupBy("symbol").agg(F.count(F.lit(1)).alias("n_train"))
    clean = vectors.filter(F.forall("v", lambda x: x.isNotNull()))
    inputs = clean.join(n_train, "symbol").select("symbol", "date", "v", "features", "n_train")
    return inputs.groupBy("symbol").applyInPandas(_train_group(lookback, list(members), config), MODEL_SCHEMA)


def training_history(models: DataFrame) -> DataFrame:
    """One row per (symbol, member, epoch) with training and validation loss and error."""
    h = models.filter(F.col("status") == "ok").select(
        "symbol", "member", "best_epoch", F.inline("history")
    )
    return h.select(
        "symbol", "member", "epoch", "loss", "val_loss", "mae", "val_mae",
        (F.col("epoch") == F.col("best_epoch")).alias("is_best"),
    )


def model_catalog(models: DataFrame) -> DataFrame:
    """Each trained member per symbol with its parameter count and training outcome."""
    return models.select(
        "symbol", "member", "n_params", "lookback", F.size("features").alias("n_features"),
        "train_rows", "best_epoch", "status",
    )


FORECAST_SCHEMA = "symbol string, step int, date date, price double, std double, members int"


def _forecast_rows(horizon: int):
    def run(batches):
        import datetime as dt

        import numpy as np
        import pandas as pd

        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                members = {m["member"]: np.asarray(m["params"], dtype="float64") for m in row.members}
                seed = np.array([list(r) for r in row.x], dtype="float64")
                means, stds, counts = estimators.recursive_forecast(members, seed, horizon)
                for i, (mu, sd, k) in enumerate(zip(means, stds, counts), start=1):
                    out.append((row.symbol, i, row.last_date + dt.timedelta(days=i),
                                mu * row.close_range + row.close_min, sd * row.close_range, k))
            yield pd.DataFrame(out, columns=["symbol", "step", "date", "price", "std", "members"])

    return run


def forecast_ensemble(
    models: DataFrame, vectors: DataFrame, bars: DataFrame, fit: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Recursive forecast feeding the members' mean back; mean and population deviation per step.

    A symbol's members are gathered into one row (at most five small vectors), joined to
    its seed window and scaler, and folded once; averaging separate member paths would give
    a different answer.
    """
    ok = models.filter(F.col("status") == "ok")
    grouped = ok.groupBy("symbol").agg(F.collect_list(F.struct("member", "params")).alias("members"))
    j = grouped.join(seeds(vectors, bars), "symbol").join(close_scaler(fit), "symbol")
    return j.mapInPandas(_forecast_rows(horizon), FORECAST_SCHEMA)


def store_models(models: DataFrame, scalers: DataFrame, path: str) -> None:
    """Write the model table (with training time) and the scalers under ``path``."""
    models.withColumn("trained_at", F.current_timestamp()).write.mode("overwrite").parquet(f"{path}/models")
    scalers.write.mode("overwrite").parquet(f"{path}/scalers")


def load_models(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a stored model table and its scalers; a missing store is an error."""
    return spark.read.parquet(f"{path}/models"), spark.read.parquet(f"{path}/scalers")


PREDICT_SCHEMA = "symbol string, member string, date date, pred double"


def _predict_rows(batches):
    import numpy as np
    import pandas as pd

    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            W = np.array([list(r) for r in row.x], dtype="float64")[None]
            p = float(estimators.predict(row.member, np.asarray(row.params, dtype="float64"), W)[0])
            out.append((row.symbol, row.member, row.date, p))
        yield pd.DataFrame(out, columns=["symbol", "member", "date", "pred"])


def predict_samples(models: DataFrame, samples: DataFrame) -> DataFrame:
    """Scaled one-step prediction of every member for every given sample window."""
    ok = models.filter(F.col("status") == "ok").select("symbol", "member", "params")
    return samples.select("symbol", "date", "x").join(ok, "symbol").mapInPandas(_predict_rows, PREDICT_SCHEMA)


def round_trip_check(models: DataFrame, reloaded: DataFrame, samples: DataFrame) -> DataFrame:
    """Per (symbol, member): do the stored and reloaded models predict the same on the samples?"""
    a = predict_samples(models, samples).withColumnRenamed("pred", "before")
    b = predict_samples(reloaded, samples).withColumnRenamed("pred", "after")
    j = a.join(b, ["symbol", "member", "date"], "full")
    return j.groupBy("symbol", "member").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.max(F.abs(F.col("before") - F.col("after"))).alias("max_abs_diff"),
        F.bool_and(F.col("before").isNotNull() & F.col("after").isNotNull() & (F.col("before") == F.col("after"))).alias(
            "same"
        ),
    )


def model_reuse(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Per requested (symbol, member, lookback, features, config): reuse a stored member or train.

    A stored member is reused only when every part of the key matches and it trained
    successfully; everything else is (re)trained.
    """
    ok = stored.filter(F.col("status") == "ok").select(*MODEL_KEY).distinct()
    reuse = requests.join(ok, MODEL_KEY, "left_semi").withColumn("action", F.lit("reuse"))
    train = requests.join(ok, MODEL_KEY, "left_anti").withColumn("action", F.lit("train"))
    same_member = stored.select("symbol", "member", F.lit(True).alias("stored_member")).distinct()
    out = reuse.unionByName(train).join(same_member, ["symbol", "member"], "left")
    reason = (
        F.when(F.col("action") == "reuse", F.lit("match"))
        .when(F.col("stored_member").isNull(), F.lit("not_stored"))
        .otherwise(F.lit("key_changed"))
    )
    return out.select("symbol", "member", "lookback", "features", "config", "action", reason.alias("reason"))
