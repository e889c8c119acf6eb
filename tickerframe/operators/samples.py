"""Scaling, look-back samples and the chronological split.

Scalers are per symbol and feature: (x - min) / (max - min), a zero range read as 1 so a
constant feature scales to 0. Features are close, then open, high, low and volume when the
symbol has values for them. Samples are look-back windows of L scaled rows (oldest first)
with the next row's scaled close as target; each symbol's first floor(0.8 n) samples train
and the rest test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.operators.cleaning import LOOKBACK, MIN_ROWS, fill_gaps, history_gate

FEATURES = ["close", "open", "high", "low", "volume"]
TRAIN_RATIO = 0.8
MIN_TEST = 10


def model_rows(bars: DataFrame, min_rows: int = MIN_ROWS, lookback: int = LOOKBACK) -> DataFrame:
    """Filled bars of the symbols that pass the history gate."""
    kept = history_gate(bars, min_rows, lookback).filter("kept").select("symbol")
    return fill_gaps(bars).join(kept, "symbol", "left_semi")


def minmax_fit(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``symbol, feature, position, data_min, data_max`` for each feature the symbol has."""
    stats = rows.groupBy("symbol").agg(
        *[
            F.struct(
                F.count(c).alias("n"), F.min(c).cast("double").alias("lo"), F.max(c).cast("double").alias("hi")
            ).alias(c)
            for c in features
        ]
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.lit(i).alias("order"), F.col(c).alias("s")) for i, c in enumerate(features)]
    )
    present = stats.select("symbol", F.filter(entries, lambda e: e["s"]["n"] > 0).alias("e"))
    return present.select("symbol", F.posexplode("e").alias("position", "x")).select(
        "symbol",
        F.col("x.feature").alias("feature"),
        F.col("position").cast("int").alias("position"),
        F.col("x.s.lo").alias("data_min"),
        F.col("x.s.hi").alias("data_max"),
    )


def _range(lo, hi):
    r = hi - lo
    return F.when(r == 0, F.lit(1.0)).otherwise(r)


def minmax_scale(rows: DataFrame, fit: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row per (symbol, date, feature) with the scaled value."""
    long = rows.select(
        "symbol",
        "date",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features])
        ),
    )
    j = long.join(fit, ["symbol", "feature"])
    scaled = (F.col("x") - F.col("data_min")) / _range(F.col("data_min"), F.col("data_max"))
    return j.select("symbol", "date", "feature", scaled.alias("scaled"))


def scaled_vectors(rows: DataFrame, fit: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``symbol, date, v``: each bar's scaled features in position order, as one array.

    The fit is pivoted to one row per symbol so the scaling is a single join on the
    symbol; features a symbol lacks are left out of its vectors.
    """
    wide_fit = fit.groupBy("symbol").agg(
        *[
            F.first(F.when(F.col("feature") == c, F.struct("data_min", "data_max")), ignorenulls=True).alias(
                f"f_{c}"
            )
            for c in features
        ],
        F.sort_array(F.collect_list(F.struct("position", "feature"))).alias("features"),
    )
    j = rows.join(wide_fit, "symbol")
    values = []
    for c in features:
        lo, hi = F.col(f"f_{c}.data_min"), F.col(f"f_{c}.data_max")
        values.append(F.when(F.col(f"f_{c}").isNotNull(), F.struct(((F.col(c) - lo) / _range(lo, hi)).alias("x"))))
    vec = F.transform(F.array_compact(F.array(*values)), lambda s: s["x"])
    return j.select(
        "symbol",
        "date",
        vec.alias("v"),
        F.transform("features", lambda s: s["feature"]).alias("features"),
    )


def _complete(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.forall("v", lambda x: x.isNotNull()))


def _numbered(vectors: DataFrame, lookback: int) -> DataFrame:
    """Complete rows with ``idx``, their sample's number (below 0: too early for one), and ``n`` samples."""
    w = Window.partitionBy("symbol")
    return _complete(vectors).withColumns({
        "idx": (F.row_number().over(w.orderBy("date")) - 1 - lookback).cast("int"),
        "n": F.count(F.lit(1)).over(w) - lookback,
    })


def _part(ratio: float, lookback: int, min_test: int) -> Column:
    """``train`` or ``test`` by ``idx`` and ``n``; null where the symbol has too few samples."""
    n_train = F.floor(F.col("n") * F.lit(ratio))
    usable = (F.col("idx") >= 0) & (n_train >= lookback) & (F.col("n") - n_train >= min_test)
    return F.when(usable, F.when(F.col("idx") < n_train, F.lit("train")).otherwise(F.lit("test")))


def _window(lookback: int) -> Column:
    return F.collect_list("v").over(Window.partitionBy("symbol").orderBy("date").rowsBetween(-lookback, -1))


def lookback_samples(vectors: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """``symbol, date, x, y``: windows of the previous ``lookback`` vectors, target the scaled close.

    Rows with a null listed feature are dropped first. The sliding frame is per symbol, so
    each symbol's series is sorted once and windows are cut in that sort.
    """
    cut = _complete(vectors).select("symbol", "date", _window(lookback).alias("x"), F.col("v")[0].alias("y"))
    return cut.filter(F.size("x") == lookback)


def holdout_samples(
    vectors: DataFrame, ratio: float = TRAIN_RATIO, lookback: int = LOOKBACK, min_test: int = MIN_TEST
) -> DataFrame:
    """The samples of :func:`lookback_samples` that the split puts into the test set.

    Windows are cut from the test rows and the ``lookback`` rows before them alone.
    """
    needed = F.col("idx") >= F.floor(F.col("n") * F.lit(ratio)) - lookback
    cut = _numbered(vectors, lookback).filter(needed).withColumn("x", _window(lookback))
    return cut.filter(_part(ratio, lookback, min_test) == "test").select("symbol", "date", "x", F.col("v")[0].alias("y"))


def latest_samples(vectors: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """``symbol, date, x`` of each symbol's last sample, from its last ``lookback`` + 1 rows only."""
    newest = Window.partitionBy("symbol").orderBy(F.desc("date"))
    recent = _complete(vectors).withColumn("back", F.row_number().over(newest)).filter(F.col("back") <= lookback + 1)
    rows = recent.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("date", "v"))).alias("rows"))
    return rows.filter(F.size("rows") == lookback + 1).select(
        "symbol", F.col("rows")[lookback]["date"].alias("date"), F.slice("rows.v", 1, lookback).alias("x")
    )


def chrono_split(
    vectors: DataFrame, ratio: float = TRAIN_RATIO, lookback: int = LOOKBACK, min_test: int = MIN_TEST
) -> DataFrame:
    """``symbol, date, part, idx`` for the samples of symbols whose split is usable.

    A sample is known by its row's number, so no window of features is built.
    """
    rows = _numbered(vectors, lookback).select("symbol", "date", _part(ratio, lookback, min_test).alias("part"), "idx")
    return rows.filter(F.col("part").isNotNull())


def validate_samples(universe: DataFrame, vectors: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Per universe symbol: counts of usable inputs and targets, and whether they match.

    Each complete row after the first ``lookback`` has an input before it; its own close is the target.
    """
    usable = _numbered(vectors, lookback).filter("idx >= 0")
    counts = usable.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_x"), F.count(F.get("v", F.lit(0))).alias("n_y"))
    found = universe.select("symbol").distinct().join(counts, "symbol", "left").fillna(0, ["n_x", "n_y"])
    return found.withColumn("ok", (F.col("n_x") > 0) & (F.col("n_x") == F.col("n_y")))


# ---- reference statements in DuckDB SQL (default parameters) ---------------------------


def _model_rows_sql() -> str:
    from tickerframe.operators.cleaning import FILL_GAPS_SQL, HISTORY_GATE_SQL

    return f"SELECT * FROM ({FILL_GAPS_SQL}) WHERE symbol IN (SELECT symbol FROM ({HISTORY_GATE_SQL}) WHERE kept)"


_LONG = " UNION ALL ".join(
    f"SELECT symbol, date, '{c}' AS feature, {i} AS o, CAST({c} AS DOUBLE) AS x FROM r" for i, c in enumerate(FEATURES)
)

MINMAX_FIT_SQL = f"""
WITH r AS ({_model_rows_sql()}), l AS ({_LONG}),
g AS (SELECT symbol, feature, o, min(x) AS lo, max(x) AS hi FROM l GROUP BY ALL HAVING count(x) > 0)
SELECT symbol, feature, CAST(row_number() OVER (PARTITION BY symbol ORDER BY o) - 1 AS INTEGER) AS position,
       lo AS data_min, hi AS data_max
FROM g
"""

MINMAX_SCALE_SQL = f"""
WITH r AS ({_model_rows_sql()}), l AS ({_LONG}), f AS ({MINMAX_FIT_SQL})
SELECT l.symbol, l.date, l.feature,
       (l.x - f.data_min) / CASE WHEN f.data_max - f.data_min = 0 THEN 1 ELSE f.data_max - f.data_min END AS scaled
FROM l JOIN f USING (symbol, feature)
"""

_SAMPLE_KEYS = f"""
r AS (SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS i FROM ({_model_rows_sql()})),
s AS (SELECT symbol, date FROM r WHERE i >= {LOOKBACK}),
k AS (SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS idx,
             count(*) OVER (PARTITION BY symbol) AS n FROM s)
"""

CHRONO_SPLIT_SQL = f"""
WITH {_SAMPLE_KEYS}
SELECT symbol, date, CASE WHEN idx < floor({TRAIN_RATIO} * n) THEN 'train' ELSE 'test' END AS part,
       CAST(idx AS INTEGER) AS idx
FROM k WHERE floor({TRAIN_RATIO} * n) >= {LOOKBACK} AND n - floor({TRAIN_RATIO} * n) >= {MIN_TEST}
"""


def _universe_sql() -> str:
    from tickerframe.sources.universe import INGEST_UNIVERSE_SQL

    return INGEST_UNIVERSE_SQL


VALIDATE_SAMPLES_SQL = f"""
WITH {_SAMPLE_KEYS},
c AS (SELECT symbol, count(*) AS n FROM s GROUP BY symbol),
u AS (SELECT DISTINCT symbol FROM ({_universe_sql()}))
SELECT u.symbol, coalesce(c.n, 0) AS n_x, coalesce(c.n, 0) AS n_y, coalesce(c.n, 0) > 0 AS ok
FROM u LEFT JOIN c USING (symbol)
"""


def _run_summary_sql() -> str:
    from tickerframe.operators.cleaning import HISTORY_GATE_SQL
    from tickerframe.operators.prices import LAND_PRICE_BARS_SQL

    return f"""
WITH u AS (SELECT DISTINCT symbol FROM ({_universe_sql()})),
b AS (SELECT DISTINCT symbol FROM ({LAND_PRICE_BARS_SQL})),
g AS ({HISTORY_GATE_SQL}),
sp AS (SELECT DISTINCT symbol FROM ({CHRONO_SPLIT_SQL}))
SELECT u.symbol,
  CASE WHEN b.symbol IS NULL THEN 'no_data' WHEN NOT coalesce(g.kept, false) THEN 'too_short'
       WHEN sp.symbol IS NULL THEN 'bad_split' ELSE 'ok' END AS status
FROM u LEFT JOIN b USING (symbol) LEFT JOIN g USING (symbol) LEFT JOIN sp USING (symbol)
"""


RUN_SUMMARY_SQL = _run_summary_sql()
