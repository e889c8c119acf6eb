"""Freshness of stored text payloads: which can be reused and which must be fetched again.

A request is a (provider, symbol, page) of a text provider. Its stored payload is reusable
while it is strictly younger than the provider's limit (one day for news and posts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.sources.payloads import newest_key

TEXT_PROVIDERS = ["finnhub", "newsapi", "gnews", "social"]
MAX_AGE_HOURS = 24.0


def _newest_per_request(payloads: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    text = payloads.filter(F.col("provider").isin(TEXT_PROVIDERS))
    requests = text.select("provider", "symbol", "page").distinct()
    as_of_c = (
        as_of if isinstance(as_of, F.Column)
        else (F.lit(as_of).cast("timestamp") if as_of is not None else payloads.agg(F.max("fetched_at")).scalar())
    )
    newest = (
        text.filter(F.col("fetched_at") <= as_of_c)
        .groupBy("provider", "symbol", "page")
        .agg(
            # The winner's fetch time is the greatest one; both aggregates are hash aggregates.
            F.max_by("payload_id", newest_key()).alias("payload_id"),
            F.max("fetched_at").alias("fetched_at"),
        )
        .select(
            "provider", "symbol", "page", "payload_id", "fetched_at",
            ((F.unix_micros(as_of_c) - F.unix_micros(F.col("fetched_at"))) / F.lit(3.6e9)).alias(
                "age_hours"
            ),
        )
    )
    return requests, newest


def fresh_snapshots(payloads: DataFrame, as_of=None, max_age_hours: float = MAX_AGE_HOURS) -> DataFrame:
    """Per request, the newest payload at or before ``as_of`` when it is still fresh."""
    _, newest = _newest_per_request(payloads, as_of)
    return newest.filter(F.col("age_hours") < max_age_hours)


def refresh_due(payloads: DataFrame, as_of=None, max_age_hours: float = MAX_AGE_HOURS) -> DataFrame:
    """Requests with no fresh payload, with the newest fetch time at or before ``as_of``."""
    requests, newest = _newest_per_request(payloads, as_of)
    fresh = newest.filter(F.col("age_hours") < max_age_hours).select("provider", "symbol", "page")
    due = requests.join(fresh, ["provider", "symbol", "page"], "left_anti")
    return due.join(
        newest.select("provider", "symbol", "page", F.col("fetched_at").alias("last_fetched_at")),
        ["provider", "symbol", "page"],
        "left",
    )


# Reference statements in DuckDB SQL (as_of = the latest fetched_at).
_NEWEST_SQL = """
WITH t AS (SELECT * FROM payloads WHERE provider IN ('finnhub', 'newsapi', 'gnews', 'social')),
a AS (SELECT max(fetched_at) AS as_of FROM payloads),
n AS (
  SELECT provider, symbol, page, payload_id, fetched_at,
         (epoch_us(a.as_of) - epoch_us(fetched_at)) / 3.6e9 AS age_hours
  FROM t, a WHERE fetched_at <= a.as_of
  QUALIFY row_number() OVER (PARTITION BY provider, symbol, page ORDER BY fetched_at DESC, payload_id DESC) = 1
)
"""

FRESH_SNAPSHOTS_SQL = _NEWEST_SQL + """
SELECT provider, symbol, page, payload_id, fetched_at, age_hours FROM n WHERE age_hours < 24
"""

REFRESH_DUE_SQL = _NEWEST_SQL + """
SELECT r.provider, r.symbol, r.page, n.fetched_at AS last_fetched_at
FROM (SELECT DISTINCT provider, symbol, page FROM t) r
LEFT JOIN n USING (provider, symbol, page)
WHERE n.age_hours IS NULL OR n.age_hours >= 24
"""
