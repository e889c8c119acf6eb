"""The one price table and checks on landed bars.

``land_price_bars`` takes, per symbol, the whole series of the first usable provider
(primary quotes, then the array-of-records service, then the date-keyed service) inside
the analysis period. Providers are never mixed within a symbol.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.sources.payloads import bars_from_av, bars_from_fmp
from tickerframe.sources.quotes import PRICE_COLUMNS, bars_from_quotes, normalized_quotes

PRICE_BAR_COLUMNS = ["symbol", "date", *PRICE_COLUMNS, "provider"]
DEFAULT_PERIOD_DAYS = 730


def price_candidates(quotes: DataFrame, payloads: DataFrame) -> DataFrame:
    """All providers' bars in one long table with their fallback priority."""
    cols = PRICE_BAR_COLUMNS
    return (
        bars_from_quotes(quotes).select(*cols).withColumn("priority", F.lit(1))
        .unionByName(bars_from_fmp(payloads).select(*cols).withColumn("priority", F.lit(2)))
        .unionByName(bars_from_av(payloads).select(*cols).withColumn("priority", F.lit(3)))
    )


def latest_date(quotes: DataFrame, payloads: DataFrame) -> Column:
    """The newest bar date of any provider, as a subquery that reads dates only."""
    dates = normalized_quotes(quotes).select("date")
    for parsed in (bars_from_fmp(payloads), bars_from_av(payloads)):
        dates = dates.union(parsed.select("date"))
    return dates.agg(F.max("date")).scalar()


def land_price_bars(
    quotes: DataFrame,
    payloads: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    period_days: int = DEFAULT_PERIOD_DAYS,
) -> DataFrame:
    """Per symbol, all in-period bars of its usable provider with the smallest priority.

    ``end`` defaults to the latest date present and ``start`` to ``end - period_days``; both
    are inclusive. A provider is usable for a symbol when it has a non-null close in the
    period. The choice is a small per-symbol aggregate joined back on the symbol.
    """
    cand = price_candidates(quotes, payloads)
    end_col = F.lit(end).cast("date") if end is not None else latest_date(quotes, payloads)
    start_col = F.lit(start).cast("date") if start is not None else F.date_sub(end_col, period_days)
    in_period = cand.filter(F.col("date").between(start_col, end_col))
    # The usable provider with the smallest priority, per symbol, as a window over the
    # symbol's candidate rows (bounded by days times providers) instead of a second pass.
    usable = F.min(F.when(F.col("close").isNotNull(), F.col("priority"))).over(Window.partitionBy("symbol"))
    return (
        in_period.withColumn("chosen", usable)
        .filter(F.col("priority") == F.col("chosen"))
        .select(*PRICE_BAR_COLUMNS)
    )


PROVIDER_PAIRS = (("primary", "fmp"), ("primary", "av"), ("fmp", "av"))


def price_differences(quotes: DataFrame, payloads: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """For each symbol, date and pair of providers: both closes (null if absent) and ``mismatch``.

    Two closes mismatch if they differ by more than ``tolerance`` times the first provider's.
    """
    closes = price_candidates(quotes, payloads).filter(F.col("close").isNotNull())
    by_day = closes.groupBy("symbol", "date").agg(
        *[F.max(F.when(F.col("provider") == p, F.col("close"))).alias(p) for p in ("primary", "fmp", "av")]
    )
    pairs = [
        F.struct(F.lit(a).alias("provider_a"), F.lit(b).alias("provider_b"), F.col(a).alias("a"), F.col(b).alias("b"))
        for a, b in PROVIDER_PAIRS
    ]
    rows = by_day.select("symbol", "date", F.inline(F.array(*pairs)))
    return rows.withColumn("mismatch", F.coalesce(F.abs(F.col("a") - F.col("b")) > tolerance * F.abs("a"), F.lit(False)))


def reconcile_price_sources(differences: DataFrame) -> DataFrame:
    """Per symbol and pair of providers that both have closes: shared days and how far they differ."""
    a, b, bad = F.col("a"), F.col("b"), F.col("mismatch")
    out = differences.groupBy("symbol", "provider_a", "provider_b").agg(
        F.count("a").alias("n_a"),
        F.count("b").alias("n_b"),
        F.count(F.when(a.isNotNull() & b.isNotNull(), 1)).alias("common_days"),
        F.count(F.when(bad, 1)).alias("mismatches"),
        F.min(F.when(bad, F.col("date"))).alias("first_mismatch"),
        F.max(F.when(bad, F.col("date"))).alias("last_mismatch"),
        F.max(F.when(a != 0, 100 * F.abs(a - b) / F.abs(a))).alias("max_diff_pct"),
    )
    return out.filter((F.col("n_a") > 0) & (F.col("n_b") > 0)).select(
        "symbol", "provider_a", "provider_b", "common_days",
        (F.col("n_a") - F.col("common_days")).alias("only_a"), (F.col("n_b") - F.col("common_days")).alias("only_b"),
        "mismatches", "first_mismatch", "last_mismatch", "max_diff_pct",
    )


def validate_bars(quotes: DataFrame) -> DataFrame:
    """Per symbol: do its landed bars pass the price checks, and if not, the first failure.

    Checks in order: ``missing_close`` (a null or NaN close among the canonical bars), then
    ``duplicate_date`` (two different raw rows for one symbol and day within one load).
    """
    bars = bars_from_quotes(quotes)
    stats = bars.groupBy("symbol").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("close").isNull()).alias("null_close"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    raw = normalized_quotes(quotes).distinct()
    dup = (
        raw.groupBy("symbol", "date", "fetched_at")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .select("symbol")
        .distinct()
        .withColumn("dup", F.lit(True))
    )
    out = stats.join(dup, "symbol", "left")
    reason = (
        F.when(F.col("rows") == 0, F.lit("empty"))
        .when(F.col("null_close") > 0, F.lit("missing_close"))
        .when(F.col("dup").isNotNull(), F.lit("duplicate_date"))
    )
    return out.select(
        "symbol",
        reason.isNull().alias("ok"),
        reason.alias("reason"),
        "rows",
        "null_close",
        "first_date",
        "last_date",
    )


ANOMALY_RULES = ["null_close", "null_volume", "high_below_low", "outside_range", "non_positive", "gap"]
MAX_WEEKDAY_GAP = 5


def bar_anomalies(bars: DataFrame, max_weekday_gap: int = MAX_WEEKDAY_GAP) -> DataFrame:
    """One row per (symbol, date, rule) for every sanity rule a bar breaks.

    ``gap`` counts weekdays strictly after the previous bar up to and including this one,
    so consecutive trading days give 1 and a Friday-to-Monday step gives 1 as well.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("date").over(w)
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    weekdays = _weekdays_between(prev, F.col("date"))
    rules = F.array(
        F.when(c.isNull(), F.lit("null_close")),
        F.when(F.col("volume").isNull(), F.lit("null_volume")),
        F.when(h < lo, F.lit("high_below_low")),
        F.when((o > h) | (o < lo) | (c > h) | (c < lo), F.lit("outside_range")),
        F.when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("non_positive")),
        F.when(weekdays > max_weekday_gap, F.lit("gap")),
    )
    return (
        bars.select("symbol", "date", *PRICE_COLUMNS)
        .withColumn("rules", F.array_compact(rules))
        .select("symbol", "date", F.explode("rules").alias("rule"))
    )


def _weekdays_between(prev, cur):
    """Number of Monday-to-Friday days d with prev < d <= cur (null when prev is null)."""
    # Days since a fixed Monday (1970-01-05); weekday index 0..6 with 5, 6 the weekend.
    def monday_days(d):
        return F.datediff(d, F.lit("1970-01-05").cast("date"))

    def weekdays_upto(d):
        n = monday_days(d)
        full = F.floor(n / 7)
        rem = n - full * 7
        return full * 5 + F.least(rem + 1, F.lit(5))

    return weekdays_upto(cur) - weekdays_upto(prev)


def bar_revisions(quotes: DataFrame) -> DataFrame:
    """(symbol, day) pairs whose close differs between landed loads.

    Exact duplicate rows count once; a pair qualifies with two or more loads and two or
    more distinct non-null closes. first and last close come from the earliest and latest
    load.
    """
    q = normalized_quotes(quotes).select("symbol", "date", "close", "fetched_at").distinct()
    agg = q.groupBy("symbol", "date").agg(
        F.count_distinct("fetched_at").alias("loads"),
        F.count_distinct("close").alias("closes"),
        F.min_by("close", "fetched_at").alias("first_close"),
        F.max_by("close", "fetched_at").alias("last_close"),
    )
    change = F.when(
        F.col("first_close").isNotNull() & (F.col("first_close") != 0),
        F.lit(100.0) * (F.col("last_close") - F.col("first_close")) / F.col("first_close"),
    )
    return agg.filter((F.col("loads") >= 2) & (F.col("closes") >= 2)).select(
        "symbol",
        F.col("date").alias("day"),
        "loads",
        "first_close",
        "last_close",
        change.alias("change_pct"),
    )


# Reference statement of land_price_bars (default period) in DuckDB SQL.
def _land_price_bars_sql() -> str:
    from tickerframe.sources.payloads import BARS_FROM_AV_SQL, BARS_FROM_FMP_SQL
    from tickerframe.sources.quotes import BARS_FROM_QUOTES_SQL

    cols = "symbol, date, open, high, low, close, adj_close, volume, provider"
    return f"""
WITH cand AS (
  SELECT {cols}, 1 AS priority FROM ({BARS_FROM_QUOTES_SQL})
  UNION ALL SELECT {cols}, 2 AS priority FROM ({BARS_FROM_FMP_SQL})
  UNION ALL SELECT {cols}, 3 AS priority FROM ({BARS_FROM_AV_SQL})
),
bounds AS (SELECT max(date) AS e, max(date) - INTERVAL {DEFAULT_PERIOD_DAYS} DAY AS s FROM cand),
inp AS (SELECT cand.* FROM cand, bounds WHERE date BETWEEN CAST(s AS DATE) AND e),
chosen AS (SELECT symbol, min(priority) AS priority FROM inp WHERE close IS NOT NULL GROUP BY symbol)
SELECT {cols} FROM inp JOIN chosen USING (symbol, priority)
"""


LAND_PRICE_BARS_SQL = _land_price_bars_sql()

_Q = r"""
  SELECT regexp_replace(symbol, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS symbol, day AS date,
         CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close, fetched_at
  FROM quotes
"""

VALIDATE_BARS_SQL = f"""
WITH b AS ({{bars}}),
s AS (SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE close IS NULL) AS null_close,
             min(date) AS first_date, max(date) AS last_date FROM b GROUP BY symbol),
raw AS (SELECT DISTINCT * FROM (
  SELECT regexp_replace(symbol, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS symbol, day, open, high, low, close,
         adj_close, volume, fetched_at FROM quotes)),
dup AS (SELECT DISTINCT symbol FROM raw GROUP BY symbol, day, fetched_at HAVING count(*) > 1),
r AS (
  SELECT s.*, CASE WHEN rows = 0 THEN 'empty' WHEN null_close > 0 THEN 'missing_close'
                   WHEN dup.symbol IS NOT NULL THEN 'duplicate_date' END AS reason
  FROM s LEFT JOIN dup USING (symbol)
)
SELECT symbol, reason IS NULL AS ok, reason, rows, null_close, first_date, last_date FROM r
"""

_WEEKDAYS_UPTO = (
    "(floor(({x} - DATE '1970-01-05') / 7) * 5"
    " + least(({x} - DATE '1970-01-05') - floor(({x} - DATE '1970-01-05') / 7) * 7 + 1, 5))"
)

BAR_ANOMALIES_SQL = f"""
WITH b AS (SELECT *, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM ({{bars}})),
r AS (
  SELECT symbol, date, 'null_close' AS rule FROM b WHERE close IS NULL
  UNION ALL SELECT symbol, date, 'null_volume' FROM b WHERE volume IS NULL
  UNION ALL SELECT symbol, date, 'high_below_low' FROM b WHERE high < low
  UNION ALL SELECT symbol, date, 'outside_range' FROM b
    WHERE coalesce(open > high, false) OR coalesce(open < low, false) OR coalesce(close > high, false)
       OR coalesce(close < low, false)
  UNION ALL SELECT symbol, date, 'non_positive' FROM b
    WHERE coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
       OR coalesce(close <= 0, false)
  UNION ALL SELECT symbol, date, 'gap' FROM b
    WHERE prev IS NOT NULL AND {_WEEKDAYS_UPTO.format(x="date")} - {_WEEKDAYS_UPTO.format(x="prev")} > {MAX_WEEKDAY_GAP}
)
SELECT symbol, date, rule FROM r
"""

BAR_REVISIONS_SQL = f"""
WITH q AS (SELECT DISTINCT * FROM ({_Q})),
g AS (
  SELECT symbol, date, count(DISTINCT fetched_at) AS loads, count(DISTINCT close) AS closes,
         arg_min(close, fetched_at) AS first_close, arg_max(close, fetched_at) AS last_close
  FROM q GROUP BY symbol, date
)
SELECT symbol, date AS day, loads, first_close, last_close,
       CASE WHEN first_close <> 0 THEN 100 * (last_close - first_close) / first_close END AS change_pct
FROM g WHERE loads >= 2 AND closes >= 2
"""


def _with_quote_bars(template: str) -> str:
    from tickerframe.sources.quotes import BARS_FROM_QUOTES_SQL

    return template.replace("{bars}", BARS_FROM_QUOTES_SQL)


VALIDATE_BARS_SQL = _with_quote_bars(VALIDATE_BARS_SQL)
BAR_ANOMALIES_SQL = _with_quote_bars(BAR_ANOMALIES_SQL)
