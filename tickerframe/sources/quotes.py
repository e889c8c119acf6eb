"""Daily bars from the primary price source.

The quotes table holds one row per symbol, day and load; a symbol's history may be landed
several times and later loads revise recent closes. The canonical bar of a (symbol, day)
is the one from its newest load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.functions.columns import nan_to_null, strip_space

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
BAR_COLUMNS = ["symbol", "date", *PRICE_COLUMNS]


def normalized_quotes(quotes: DataFrame) -> DataFrame:
    """Trim symbols and turn NaN prices into null; one row per landed quote."""
    return quotes.select(
        strip_space(F.col("symbol")).alias("symbol"),
        F.col("day").alias("date"),
        *[nan_to_null(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        "fetched_at",
    )


def bars_from_quotes(
    quotes: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """One bar per (symbol, date): the row of the newest load.

    The day filter is applied to the raw table first so it reaches the Parquet scan.
    Each price is its own ``max_by(value, fetched_at)``: rows of one (symbol, day) that tie
    on ``fetched_at`` are copies of one load, so the columns always come from the same load,
    and with primitive buffers the aggregate is a hash aggregate with a map-side partial
    step, so a heavily re-loaded symbol is combined before the shuffle.
    """
    if start is not None:
        quotes = quotes.filter(F.col("day") >= F.lit(start).cast("date"))
    if end is not None:
        quotes = quotes.filter(F.col("day") <= F.lit(end).cast("date"))
    q = normalized_quotes(quotes)
    return (
        q.groupBy("symbol", "date")
        .agg(
            *[F.max_by(c, "fetched_at").alias(c) for c in PRICE_COLUMNS],
            F.max("fetched_at").alias("fetched_at"),
        )
        .select("symbol", "date", *PRICE_COLUMNS, F.lit("primary").alias("provider"), "fetched_at")
    )


# Reference statement of bars_from_quotes in DuckDB SQL over the landed ``quotes`` table.
# NaN is neither finite nor infinite, so the CASE turns it into NULL.
BARS_FROM_QUOTES_SQL = r"""
SELECT symbol, date, open, high, low, close, adj_close, volume,
       'primary' AS provider, fetched_at
FROM (
  SELECT regexp_replace(symbol, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS symbol,
         day AS date,
         CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
         CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
         CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
         CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
         CASE WHEN isfinite(adj_close) OR isinf(adj_close) THEN adj_close END AS adj_close,
         CASE WHEN isfinite(volume) OR isinf(volume) THEN volume END AS volume,
         fetched_at
  FROM quotes
)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
"""
