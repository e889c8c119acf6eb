"""Gap filling and the history gate.

Filling is a pair of window frames per column in one sort per symbol: a running last
non-null value (forward fill) and, for the leading gap that remains, the first non-null
value of the whole series. No frame runs from the current row to the end of the series,
which Spark would recompute for every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.sources.quotes import PRICE_COLUMNS

MIN_ROWS = 110
LOOKBACK = 60


def fill_forward_back(
    df: DataFrame, columns: list[str], key: str = "symbol", order: str = "date"
) -> DataFrame:
    """Each null takes the latest earlier non-null value of its column, else the earliest later one."""
    # One SQL expression per column keeps planning cheap for wide tables.
    spec = f"PARTITION BY `{key}` ORDER BY `{order}`"
    upto = f"OVER ({spec} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    whole = f"OVER ({spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    filled = {
        c: F.expr(f"coalesce(last(`{c}`, true) {upto}, first(`{c}`, true) {whole})") for c in columns
    }
    return df.withColumns(filled)


def fill_gaps(bars: DataFrame, columns: list[str] = PRICE_COLUMNS) -> DataFrame:
    """Forward- then back-fill every price column per symbol; drop bars still without a close."""
    out = fill_forward_back(bars.select("symbol", "date", *columns), list(columns))
    return out.filter(F.col("close").isNotNull())


def history_gate(bars: DataFrame, min_rows: int = MIN_ROWS, lookback: int = LOOKBACK) -> DataFrame:
    """Per symbol: bars with a close, and whether that is enough history to model."""
    return (
        bars.groupBy("symbol")
        .agg(F.count("close").alias("rows"))
        .withColumn("kept", (F.col("rows") >= min_rows) & (F.col("rows") >= lookback + 1))
    )


def _bars_sql() -> str:
    from tickerframe.operators.prices import LAND_PRICE_BARS_SQL

    return LAND_PRICE_BARS_SQL


def _fill_sql(c: str) -> str:
    return (
        f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date"
        f" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),"
        f" first_value({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date"
        f" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
    )


# Reference statements in DuckDB SQL (default parameters).
FILL_GAPS_SQL = f"""
SELECT * FROM (
  SELECT symbol, date, {", ".join(_fill_sql(c) for c in PRICE_COLUMNS)}
  FROM ({_bars_sql()})
) WHERE close IS NOT NULL
"""

HISTORY_GATE_SQL = f"""
SELECT symbol, count(close) AS rows, count(close) >= {MIN_ROWS} AND count(close) >= {LOOKBACK + 1} AS kept
FROM ({_bars_sql()}) GROUP BY symbol
"""
