"""Simple forecast members on the held-out bars, their metrics and ensembles.

The series of a symbol is its bars with a close, numbered 0..n-1 by date; rows with index
>= floor(0.8 n) (and >= 1) are the test rows. Members predict each test close from earlier
closes only: ``last`` (previous close), ``sma5`` and ``sma20`` (mean of up to the previous 5
or 20 closes). Everything is window frames and grouped aggregates over one sort per symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.operators.metrics import regression_metrics, sign_match_rate

TRAIN_RATIO = 0.8
MEMBERS = ["last", "sma5", "sma20"]
MEMBER_WEIGHTS = {"last": 0.5, "sma5": 0.3, "sma20": 0.2}
BAND_K = 2.0


def holdout_frame(bars: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Test rows with each member's prediction: ``symbol, date, y, last, sma5, sma20``."""
    s = bars.filter(F.col("close").isNotNull()).select("symbol", "date", "close")
    w = Window.partitionBy("symbol").orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    framed = s.select(
        "symbol",
        "date",
        F.col("close").alias("y"),
        (F.row_number().over(w) - 1).alias("idx"),
        n.alias("n"),
        F.lag("close").over(w).alias("last"),
        F.avg("close").over(w.rowsBetween(-5, -1)).alias("sma5"),
        F.avg("close").over(w.rowsBetween(-20, -1)).alias("sma20"),
    )
    test = (F.col("idx") >= F.floor(F.col("n") * F.lit(ratio))) & (F.col("idx") >= 1)
    return framed.filter(test).select("symbol", "date", "y", *MEMBERS)


def _member_rows(test: DataFrame) -> DataFrame:
    return test.select(
        "symbol", "date", "y",
        F.inline(F.array(*[F.struct(F.lit(m).alias("member"), F.col(m).alias("p")) for m in MEMBERS])),
    )


def naive_forecast_metrics(bars: DataFrame) -> DataFrame:
    """Metrics of the previous-close forecast on each symbol's test rows."""
    t = holdout_frame(bars).select("symbol", "date", "y", F.col("last").alias("p"))
    m = regression_metrics(t, ["symbol"], constant_truth_exact_is_one=True)
    return m.select(
        "symbol", F.col("n").alias("n_test"), "mse", "mae", F.sqrt("mse").alias("rmse"), "mape", "r2",
        "direction_up_pct",
    )


def direction_sign_rate(bars: DataFrame) -> DataFrame:
    t = holdout_frame(bars).select("symbol", "date", "y", F.col("last").alias("p"))
    return sign_match_rate(t, ["symbol"])


def member_metrics(bars: DataFrame) -> DataFrame:
    """mse, mae, r2 (0 for constant truth) and three-way direction rate per symbol and member."""
    rows = _member_rows(holdout_frame(bars))
    keys = ["symbol", "member"]
    m = regression_metrics(rows, keys, constant_truth_exact_is_one=False)
    d = sign_match_rate(rows, keys)
    return m.join(d, keys).select(*keys, "mse", "mae", "r2", F.col("rate").alias("direction"))


def ensemble_metrics(bars: DataFrame) -> DataFrame:
    """Member metrics plus an ``ensemble_average`` row: the mean of the members' metrics."""
    mm = member_metrics(bars)
    avg = mm.groupBy("symbol").agg(
        F.lit("ensemble_average").alias("member"),
        *[F.avg(c).alias(c) for c in ["mse", "mae", "r2", "direction"]],
    )
    return mm.unionByName(avg)


def ensemble_mean_std(bars: DataFrame) -> DataFrame:
    """Per test bar: mean and population deviation of the members' predictions."""
    t = holdout_frame(bars)
    preds = F.filter(F.array(*[F.col(m) for m in MEMBERS]), lambda x: x.isNotNull())
    k = F.size("p")
    mean = F.aggregate("p", F.lit(0.0), lambda a, x: a + x) / k
    return (
        t.select("symbol", "date", "y", preds.alias("p"))
        .withColumn("mean", mean)
        .select(
            "symbol",
            "date",
            "mean",
            F.sqrt(
                F.aggregate("p", F.lit(0.0), lambda a, x: a + (x - F.col("mean")) * (x - F.col("mean"))) / k
            ).alias("std"),
            k.cast("int").alias("members"),
            "y",
        )
    )


def forecast_band(bars: DataFrame, k: float = BAND_K) -> DataFrame:
    """Mean ± k deviations of the members, and whether the actual close falls inside."""
    e = ensemble_mean_std(bars)
    lower = F.col("mean") - F.lit(k) * F.col("std")
    upper = F.col("mean") + F.lit(k) * F.col("std")
    return e.select(
        "symbol", "date", lower.alias("lower"), upper.alias("upper"),
        ((F.col("y") >= lower) & (F.col("y") <= upper)).alias("covered"),
    )


def weighted_ensemble(bars: DataFrame, weights: dict[str, float] = MEMBER_WEIGHTS) -> DataFrame:
    """Weighted mean prediction and its variance w'Cw from the members' error covariances."""
    t = holdout_frame(bars)
    pred = sum(F.lit(w) * F.col(m) for m, w in weights.items())
    errs = t.select("symbol", *[(F.col(m) - F.col("y")).alias(f"e_{m}") for m in weights])
    names = list(weights)
    terms = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            terms.append(F.lit(weights[a] * weights[b]) * F.covar_pop(f"e_{a}", f"e_{b}"))
    var = errs.groupBy("symbol").agg(sum(terms[1:], terms[0]).alias("variance"))
    return t.select("symbol", "date", pred.alias("pred")).join(var, "symbol")


# ---- reference statements in DuckDB SQL (default parameters) ---------------------------


def _bars_sql() -> str:
    from tickerframe.operators.prices import LAND_PRICE_BARS_SQL

    return LAND_PRICE_BARS_SQL


_TEST_ROWS = f"""
s AS (
  SELECT symbol, date, close AS y, row_number() OVER o - 1 AS idx, count(*) OVER (PARTITION BY symbol) AS n,
         lag(close) OVER o AS last,
         avg(close) OVER (o ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS sma5,
         avg(close) OVER (o ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS sma20
  FROM ({_bars_sql()}) WHERE close IS NOT NULL
  WINDOW o AS (PARTITION BY symbol ORDER BY date)
),
t AS (SELECT symbol, date, y, last, sma5, sma20 FROM s WHERE idx >= floor(0.8 * n) AND idx >= 1)
"""

_MEMBER_ROWS = """
m AS (
  SELECT symbol, date, y, 'last' AS member, last AS p FROM t
  UNION ALL SELECT symbol, date, y, 'sma5', sma5 FROM t
  UNION ALL SELECT symbol, date, y, 'sma20', sma20 FROM t
),
mp AS (
  SELECT *, lag(y) OVER w AS y_prev, lag(p) OVER w AS p_prev, avg(y) OVER (PARTITION BY symbol, member) AS y_mean
  FROM m WINDOW w AS (PARTITION BY symbol, member ORDER BY date)
)
"""

NAIVE_FORECAST_METRICS_SQL = f"""
WITH {_TEST_ROWS},
tp AS (
  SELECT *, last AS p, lag(y) OVER w AS y_prev, lag(last) OVER w AS p_prev, avg(y) OVER (PARTITION BY symbol) AS y_mean
  FROM t WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
g AS (
  SELECT symbol, count(*) AS n_test, avg((p - y) * (p - y)) AS mse, avg(abs(p - y)) AS mae,
         avg(abs(p - y) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
         sum((p - y) * (p - y)) AS sse, sum((y - y_mean) * (y - y_mean)) AS sst,
         100 * avg(CASE WHEN y_prev IS NOT NULL THEN CAST((y > y_prev) = (p > p_prev) AS DOUBLE) END) AS direction_up_pct
  FROM tp GROUP BY symbol
)
SELECT symbol, n_test, mse, mae, sqrt(mse) AS rmse, mape,
       CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2,
       direction_up_pct
FROM g
"""

DIRECTION_SIGN_RATE_SQL = f"""
WITH {_TEST_ROWS},
tp AS (SELECT *, lag(y) OVER w AS y_prev, lag(last) OVER w AS p_prev FROM t WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol,
       coalesce(avg(CASE WHEN y_prev IS NOT NULL THEN CAST(sign(y - y_prev) = sign(last - p_prev) AS DOUBLE) END), 0)
         AS rate
FROM tp GROUP BY symbol
"""

MEMBER_METRICS_SQL = f"""
WITH {_TEST_ROWS}, {_MEMBER_ROWS},
g AS (
  SELECT symbol, member, avg((p - y) * (p - y)) AS mse, avg(abs(p - y)) AS mae,
         sum((p - y) * (p - y)) AS sse, sum((y - y_mean) * (y - y_mean)) AS sst,
         coalesce(avg(CASE WHEN y_prev IS NOT NULL THEN CAST(sign(y - y_prev) = sign(p - p_prev) AS DOUBLE) END), 0)
           AS direction
  FROM mp GROUP BY symbol, member
)
SELECT symbol, member, mse, mae, CASE WHEN sst = 0 THEN 0.0 ELSE 1 - sse / sst END AS r2, direction FROM g
"""

ENSEMBLE_METRICS_SQL = f"""
WITH mm AS ({MEMBER_METRICS_SQL})
SELECT * FROM mm
UNION ALL
SELECT symbol, 'ensemble_average' AS member, avg(mse), avg(mae), avg(r2), avg(direction) FROM mm GROUP BY symbol
"""

ENSEMBLE_MEAN_STD_SQL = f"""
WITH {_TEST_ROWS}, {_MEMBER_ROWS}
SELECT symbol, date, avg(p) AS mean, stddev_pop(p) AS std, CAST(count(p) AS INTEGER) AS members
FROM m WHERE p IS NOT NULL GROUP BY symbol, date
"""

FORECAST_BAND_SQL = f"""
WITH {_TEST_ROWS}, {_MEMBER_ROWS},
e AS (SELECT symbol, date, any_value(y) AS y, avg(p) AS mean, stddev_pop(p) AS std FROM m GROUP BY symbol, date)
SELECT symbol, date, mean - 2 * std AS lower, mean + 2 * std AS upper, y >= mean - 2 * std AND y <= mean + 2 * std AS covered
FROM e
"""

WEIGHTED_ENSEMBLE_SQL = f"""
WITH {_TEST_ROWS},
e AS (SELECT symbol, last - y AS e1, sma5 - y AS e2, sma20 - y AS e3 FROM t),
v AS (
  SELECT symbol,
    0.25 * covar_pop(e1, e1) + 0.09 * covar_pop(e2, e2) + 0.04 * covar_pop(e3, e3)
    + 2 * 0.15 * covar_pop(e1, e2) + 2 * 0.1 * covar_pop(e1, e3) + 2 * 0.06 * covar_pop(e2, e3) AS variance
  FROM e GROUP BY symbol
)
SELECT t.symbol, t.date, 0.5 * last + 0.3 * sma5 + 0.2 * sma20 AS pred, v.variance FROM t JOIN v USING (symbol)
"""
