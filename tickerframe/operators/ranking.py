"""Ranking symbols by return and the report tables built from the ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.functions.formatting import fixed4, money, percent, short_name

MIN_RETURN = 50.0
TOP_N = 10


def period_returns(bars: DataFrame) -> DataFrame:
    """``symbol, current_price, return_pct`` from the first and last non-null close."""
    c = bars.filter(F.col("close").isNotNull())
    r = c.groupBy("symbol").agg(
        F.min_by("close", "date").alias("first"), F.max_by("close", "date").alias("current_price")
    )
    return r.filter(F.col("first") != 0).select(
        "symbol",
        "current_price",
        (F.lit(100.0) * (F.col("current_price") - F.col("first")) / F.col("first")).alias("return_pct"),
    )


def first_listing(universe: DataFrame) -> DataFrame:
    """Each universe symbol once: its smallest position and the name on that line."""
    return universe.groupBy("symbol").agg(
        F.min("position").alias("position"), F.min_by("name", "position").alias("name")
    )


def top_returns(
    returns: DataFrame, universe: DataFrame, min_return: float = MIN_RETURN, top_n: int = TOP_N
) -> DataFrame:
    """The best ``top_n`` symbols with ``return_pct >= min_return``, else the first ``top_n``.

    Both lists are top-k sorts (``TakeOrderedAndProject``); whether any symbol qualifies is
    a scalar subquery, so no branch is decided on the client.
    """
    cand = returns.join(first_listing(universe), "symbol")
    qualifies = F.col("return_pct") >= F.lit(min_return)
    n_q = cand.filter(qualifies).agg(F.count(F.lit(1))).scalar()
    best = cand.filter(qualifies).orderBy(F.desc("return_pct"), "position").limit(top_n)
    best = best.withColumn("met_threshold", F.lit(True))
    first = cand.orderBy("position").limit(top_n).withColumn("met_threshold", F.lit(False))
    chosen = best.unionByName(first).filter(F.col("met_threshold") == (n_q > 0))
    w = Window.orderBy(F.desc("met_threshold"), F.when(F.col("met_threshold"), -F.col("return_pct")), "position")
    return chosen.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "symbol", "name", "position", "current_price", "return_pct", "met_threshold",
    )


def summary_table(ranked: DataFrame) -> DataFrame:
    """Report summary lines: short name, current and target price, and return."""
    target = F.col("current_price") * (F.lit(1.0) + F.col("return_pct") / F.lit(100.0))
    return ranked.select(
        "rank",
        "symbol",
        short_name(F.col("name")).alias("name_text"),
        money(F.col("current_price")).alias("current"),
        money(target).alias("target"),
        percent(F.col("return_pct")).alias("return_text"),
    )


def detail_table(ranked: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per ranked symbol: title, prices, return, R-squared (4 places) and direction (2 places).

    ``metrics`` has ``symbol, r2, directional_accuracy`` (a percent); symbols without a
    model show ``n/a``.
    """
    j = ranked.join(metrics.select("symbol", "r2", "directional_accuracy"), "symbol", "left")
    target = F.col("current_price") * (F.lit(1.0) + F.col("return_pct") / F.lit(100.0))
    return j.select(
        "rank",
        "symbol",
        F.concat_ws(" - ", "symbol", "name").alias("title"),
        money(F.col("current_price")).alias("current"),
        money(target).alias("target"),
        percent(F.col("return_pct")).alias("return_text"),
        F.coalesce(fixed4(F.col("r2")), F.lit("n/a")).alias("r2_text"),
        F.coalesce(percent(F.col("directional_accuracy")), F.lit("n/a")).alias("direction_text"),
    )


# ---- reference statements in DuckDB SQL (default parameters) ---------------------------


def _top_returns_sql() -> str:
    from tickerframe.operators.prices import LAND_PRICE_BARS_SQL
    from tickerframe.sources.universe import INGEST_UNIVERSE_SQL

    return f"""
WITH b AS (SELECT * FROM ({LAND_PRICE_BARS_SQL}) WHERE close IS NOT NULL),
r AS (SELECT symbol, arg_min(close, date) AS f, arg_max(close, date) AS current_price FROM b GROUP BY symbol),
ret AS (SELECT symbol, current_price, 100 * (current_price - f) / f AS return_pct FROM r WHERE f <> 0),
u AS (SELECT symbol, min(position) AS position, arg_min(name, position) AS name
      FROM ({INGEST_UNIVERSE_SQL}) GROUP BY symbol),
c AS (SELECT ret.*, u.position, u.name FROM ret JOIN u USING (symbol)),
q AS (SELECT * FROM c WHERE return_pct >= {MIN_RETURN} ORDER BY return_pct DESC, position LIMIT {TOP_N}),
fb AS (SELECT * FROM c ORDER BY position LIMIT {TOP_N})
SELECT CAST(row_number() OVER (ORDER BY return_pct DESC, position) AS INTEGER) AS rank, symbol, name, position,
       current_price, return_pct, true AS met_threshold FROM q
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY position) AS INTEGER), symbol, name, position, current_price, return_pct,
       false FROM fb WHERE (SELECT count(*) FROM q) = 0
"""


TOP_RETURNS_SQL = _top_returns_sql()

SUMMARY_TABLE_SQL = f"""
SELECT rank, symbol,
  CASE WHEN length(name) > 30 THEN substr(name, 1, 30) || '...' ELSE name END AS name_text,
  '$' || printf('%.2f', current_price) AS current,
  '$' || printf('%.2f', current_price * (1 + return_pct / 100)) AS target,
  printf('%.2f', return_pct) || '%' AS return_text
FROM ({TOP_RETURNS_SQL})
"""
