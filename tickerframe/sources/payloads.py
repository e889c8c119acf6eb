"""Normalising raw provider responses landed in the ``payloads`` table.

Each provider delivers JSON of its own shape. Parsing keeps every numeric field as text
first (the JSON reader hands back the literal for any token under a string schema) and
converts with ``try_cast``, so one malformed value nulls that value and never fails the job.
Only the payloads that survive the freshness selection are parsed, and each only once: the
arrays are exploded with the ``_outer`` generators and empty results dropped afterwards,
because a plain ``explode`` lets the optimizer infer a ``size(from_json(...)) > 0`` filter
and push it below the selection join, which would parse every payload twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.functions.columns import (
    epoch_utc_date,
    strip_space,
    to_double,
    utc_date,
)

FMP_SCHEMA = (
    "struct<historical: array<struct<date: string, open: string, high: string, low: string,"
    " close: string, adjClose: string, volume: string>>>"
)
AV_SCHEMA = "struct<`Time Series (Daily)`: map<string, map<string, string>>>"
FINNHUB_SCHEMA = (
    "array<struct<datetime: string, headline: string, summary: string, url: string,"
    " source: string>>"
)
ARTICLES_SCHEMA = (
    "struct<articles: array<struct<source: string, author: string, title: string,"
    " description: string, url: string, publishedAt: string>>>"
)
SOCIAL_SCHEMA = (
    "struct<data: array<struct<id: string, author_id: string, created_at: string,"
    " text: string, lang: string, is_retweet: string,"
    " public_metrics: struct<like_count: string, retweet_count: string>>>>"
)

NEWS_COLUMNS = ["symbol", "provider", "item_id", "date", "headline", "summary", "url", "source"]
POST_COLUMNS = [
    "symbol", "post_id", "created_at", "date", "text", "lang", "is_retweet", "likes", "retweets",
]


def newest_key() -> Column:
    """One number ordering payloads by ``fetched_at``, then ``payload_id``.

    It is the fetch time in microseconds times 10^19 plus the id, as DECIMAL(38,0): any id
    is smaller than 10^19 in magnitude, so the fetch time decides first, and the product
    stays below 10^38 for every timestamp. Unlike a struct, the number keeps ``max_by`` a
    hash aggregate with a map-side partial step.
    """
    shift = F.expr("CAST(10000000000000000000 AS DECIMAL(38,0))")
    micros = F.unix_micros(F.col("fetched_at")).cast("decimal(38,0)")
    return (micros * shift + F.col("payload_id").cast("decimal(38,0)")).cast("decimal(38,0)")


def latest_payloads(payloads: DataFrame, providers: list[str], by_provider: bool) -> DataFrame:
    """The newest payload per symbol (or per provider and symbol) of the given providers.

    Ties in ``fetched_at`` go to the greatest ``payload_id``. The winner is chosen on the
    small metadata columns only, then the payload bodies are semi-joined to the winners, so
    the large text is shuffled at most once and never through the aggregation.
    """
    src = payloads.filter(F.col("provider").isin(providers)).withColumn(
        "symbol", strip_space(F.col("symbol"))
    )
    keys = ["provider", "symbol"] if by_provider else ["symbol"]
    winners = src.groupBy(*keys).agg(F.max_by("payload_id", newest_key()).alias("payload_id"))
    return src.join(winners.select("payload_id"), "payload_id", "left_semi")


def _item_id(url: Column, payload_id: Column, idx: Column) -> Column:
    return F.when(url.isNotNull() & (url != ""), url).otherwise(
        F.concat_ws(":", payload_id.cast("string"), idx.cast("string"))
    )


def full_date(text: Column) -> Column:
    """The date of a text that begins with year, month and day; null for a bare year or month."""
    return F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), text.try_cast("date"))


def bars_from_fmp(payloads: DataFrame) -> DataFrame:
    """Bars from array-of-records payloads (``historical`` newest first).

    A payload in which no record carries ``close`` takes ``adjClose`` as close for all its
    records; the decision is per payload, made inside the array without a shuffle. If a
    payload repeats a date the first record in array order wins.
    """
    p = latest_payloads(payloads, ["fmp"], by_provider=False)
    parsed = p.select(
        "symbol", "payload_id", F.from_json("payload", FMP_SCHEMA).historical.alias("h")
    ).withColumn("has_close", F.exists("h", lambda r: r.close.isNotNull()))
    recs = parsed.select(
        "symbol", "payload_id", "has_close", F.posexplode_outer("h").alias("pos", "r")
    ).filter(F.col("pos").isNotNull()).select(
        "symbol",
        "payload_id",
        "pos",
        full_date(F.col("r.date")).alias("date"),
        to_double(F.col("r.open")).alias("open"),
        to_double(F.col("r.high")).alias("high"),
        to_double(F.col("r.low")).alias("low"),
        to_double(F.when(F.col("has_close"), F.col("r.close")).otherwise(F.col("r.adjClose"))).alias(
            "close"
        ),
        to_double(F.col("r.adjClose")).alias("adj_close"),
        to_double(F.col("r.volume")).alias("volume"),
    ).filter(F.col("date").isNotNull())
    # Positions are unique within a payload, so per-column min_by takes one record's values.
    values = ["open", "high", "low", "close", "adj_close", "volume"]
    return (
        recs.groupBy("symbol", "date", "payload_id")
        .agg(*[F.min_by(c, "pos").alias(c) for c in values])
        .select("symbol", "date", *values, F.lit("fmp").alias("provider"), "payload_id")
    )


def bars_from_av(payloads: DataFrame) -> DataFrame:
    """Bars from date-keyed payloads whose field names carry a ``"1. "``-style prefix."""
    p = latest_payloads(payloads, ["av"], by_provider=False)
    series = p.select(
        "symbol", "payload_id", F.from_json("payload", AV_SCHEMA)["Time Series (Daily)"].alias("ts")
    )
    days = series.select("symbol", "payload_id", F.explode_outer("ts").alias("k", "fields")).select(
        "symbol",
        "payload_id",
        full_date(F.col("k")).alias("date"),
        F.transform_keys(
            "fields", lambda k, v: F.lower(F.regexp_replace(k, r"^[0-9]+\.\s*", ""))
        ).alias("f"),
    ).filter(F.col("date").isNotNull())
    return days.select(
        "symbol",
        "date",
        *[to_double(F.col("f")[name]).alias(name) for name in ["open", "high", "low", "close"]],
        to_double(F.col("f")["adjusted close"]).alias("adj_close"),
        to_double(F.col("f")["volume"]).alias("volume"),
        F.lit("av").alias("provider"),
        "payload_id",
    )


def news_from_finnhub(payloads: DataFrame) -> DataFrame:
    """News items from epoch-stamped arrays; the date is the UTC day of ``datetime``."""
    return finnhub_from_payloads(latest_payloads(payloads, ["finnhub"], by_provider=False))


def _source_name(raw: Column) -> Column:
    """``source`` is normally an object with a ``name``; a bare string is kept as is."""
    return F.when(raw.startswith("{"), F.get_json_object(raw, "$.name")).otherwise(raw)


def articles_from_payloads(p: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode ``articles`` of article-search payloads into news items (no selection).

    ``keep`` names payload columns to carry onto every item (for example ``fetched_at``).
    """
    items = p.select(
        "symbol",
        "provider",
        "payload_id",
        *[F.col(c).alias(f"_k_{c}") for c in keep],
        F.posexplode_outer(F.from_json("payload", ARTICLES_SCHEMA).articles).alias("i", "r"),
    )
    return items.filter(F.col("i").isNotNull()).select(
        "symbol",
        "provider",
        _item_id(F.col("r.url"), F.col("payload_id"), F.col("i")).alias("item_id"),
        F.substring(F.col("r.publishedAt"), 1, 10).try_cast("date").alias("date"),
        F.col("r.title").alias("headline"),
        F.col("r.description").alias("summary"),
        F.col("r.url").alias("url"),
        _source_name(F.col("r.source")).alias("source"),
        *[F.col(f"_k_{c}").alias(c) for c in keep],
    ).filter(F.col("date").isNotNull())


def finnhub_from_payloads(p: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode finnhub arrays into news items (no selection); ``keep`` as for articles."""
    items = p.select(
        "symbol",
        "payload_id",
        *[F.col(c).alias(f"_k_{c}") for c in keep],
        # The parser would take an error object for an array of one item.
        F.posexplode_outer(F.when(F.ltrim("payload").startswith("["), F.from_json("payload", FINNHUB_SCHEMA))).alias("i", "r"),
    )
    return items.filter(F.col("i").isNotNull()).select(
        "symbol",
        F.lit("finnhub").alias("provider"),
        _item_id(F.col("r.url"), F.col("payload_id"), F.col("i")).alias("item_id"),
        epoch_utc_date(F.col("r.datetime").try_cast("double")).alias("date"),
        F.col("r.headline").alias("headline"),
        F.col("r.summary").alias("summary"),
        F.col("r.url").alias("url"),
        F.col("r.source").alias("source"),
        *[F.col(f"_k_{c}").alias(c) for c in keep],
    )


def news_from_articles(payloads: DataFrame) -> DataFrame:
    """News items from the two article-search services, newest payload per provider and symbol."""
    p = latest_payloads(payloads, ["newsapi", "gnews"], by_provider=True)
    return articles_from_payloads(p)


def _utc_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text as UTC; text without an offset is read as UTC too."""
    zoned = F.when(text.rlike(r"(Z|[+-]\d\d:?\d\d)$"), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def posts_from_payloads(social: DataFrame) -> DataFrame:
    """Every post of every social page, with the page's ordering keys (no de-duplication)."""
    rows = social.select(
        strip_space(F.col("symbol")).alias("symbol"),
        "payload_id",
        "fetched_at",
        F.explode_outer(F.from_json("payload", SOCIAL_SCHEMA).data).alias("r"),
    )
    created = _utc_timestamp(F.col("r.created_at"))
    return rows.select(
        "symbol",
        "payload_id",
        "fetched_at",
        F.col("r.id").alias("post_id"),
        F.col("r.author_id").alias("author_id"),
        created.alias("created_at"),
        utc_date(created).alias("date"),
        F.col("r.text").alias("text"),
        F.col("r.lang").alias("lang"),
        F.col("r.is_retweet").try_cast("boolean").alias("is_retweet"),
        F.coalesce(F.col("r.public_metrics.like_count").try_cast("double").cast("long"), F.lit(0))
        .cast("long")
        .alias("likes"),
        F.coalesce(
            F.col("r.public_metrics.retweet_count").try_cast("double").cast("long"), F.lit(0)
        )
        .cast("long")
        .alias("retweets"),
    ).filter(F.col("post_id").isNotNull())


def posts_scan(payloads: DataFrame, with_author: bool = False) -> DataFrame:
    """One row per (symbol, post_id) over all social pages; the newest delivery wins.

    Pages are delivered more than once and one symbol may hold a large share of them. The
    de-duplication is a partial aggregate keyed by (symbol, post_id), so repeated deliveries
    collapse map-side and a hot symbol spreads over many post ids.
    """
    social = payloads.filter(F.col("provider") == "social")
    posts = posts_from_payloads(social)
    cols = [c for c in POST_COLUMNS if c not in ("symbol", "post_id")]
    if with_author:
        cols.append("author_id")
    newest = F.max_by(F.struct(*cols), F.struct("fetched_at", "payload_id"))
    out = posts.groupBy("symbol", "post_id").agg(newest.alias("p"))
    return out.select("symbol", "post_id", *[F.col(f"p.{c}").alias(c) for c in cols])


# Reference statements in DuckDB SQL over the landed ``payloads`` table.
_LATEST_SQL = """
SELECT * FROM payloads WHERE provider = '{provider}'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

BARS_FROM_FMP_SQL = (
    r"""
WITH p AS ("""
    + _LATEST_SQL.format(provider="fmp")
    + r"""),
h AS (SELECT symbol, payload_id, json_extract(payload, '$.historical') AS h FROM p),
r AS (
  SELECT symbol, payload_id, i, json_extract(h, '$[' || i || ']') AS rec
  FROM h, range(coalesce(json_array_length(h), 0)::BIGINT) t(i)
),
c AS (
  SELECT *, bool_or(rec->>'close' IS NOT NULL) OVER (PARTITION BY payload_id) AS has_close
  FROM r
),
v AS (
  SELECT symbol, payload_id, i, TRY_CAST(rec->>'date' AS DATE) AS date,
         TRY_CAST(rec->>'open' AS DOUBLE) AS open,
         TRY_CAST(rec->>'high' AS DOUBLE) AS high,
         TRY_CAST(rec->>'low' AS DOUBLE) AS low,
         TRY_CAST(CASE WHEN has_close THEN rec->>'close' ELSE rec->>'adjClose' END AS DOUBLE) AS close,
         TRY_CAST(rec->>'adjClose' AS DOUBLE) AS adj_close,
         TRY_CAST(rec->>'volume' AS DOUBLE) AS volume
  FROM c
)
SELECT symbol, date, open, high, low, close, adj_close, volume, 'fmp' AS provider, payload_id
FROM v WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY i) = 1
"""
)

BARS_FROM_AV_SQL = (
    r"""
WITH p AS ("""
    + _LATEST_SQL.format(provider="av")
    + r"""),
m AS (SELECT symbol, payload_id, json_extract(payload, '$."Time Series (Daily)"') AS ts FROM p),
k AS (SELECT symbol, payload_id, ts, unnest(json_keys(ts)) AS k FROM m WHERE ts IS NOT NULL),
d AS (
  SELECT symbol, payload_id, TRY_CAST(k AS DATE) AS date,
         json_extract(ts, '$."' || k || '"') AS fields
  FROM k
),
f AS (
  SELECT symbol, payload_id, date, fields, unnest(json_keys(fields)) AS fk FROM d
  WHERE date IS NOT NULL
),
n AS (
  SELECT symbol, payload_id, date,
         lower(regexp_replace(fk, '^[0-9]+\.\s*', '')) AS name,
         TRY_CAST(json_extract_string(fields, '$."' || fk || '"') AS DOUBLE) AS value
  FROM f
)
SELECT symbol, date,
       max(value) FILTER (WHERE name = 'open') AS open,
       max(value) FILTER (WHERE name = 'high') AS high,
       max(value) FILTER (WHERE name = 'low') AS low,
       max(value) FILTER (WHERE name = 'close') AS close,
       max(value) FILTER (WHERE name = 'adjusted close') AS adj_close,
       max(value) FILTER (WHERE name = 'volume') AS volume,
       'av' AS provider, payload_id
FROM n GROUP BY symbol, date, payload_id
"""
)

# UTC calendar date of epoch seconds in DuckDB, independent of its TimeZone setting.
_EPOCH_DATE = "(DATE '1970-01-01' + CAST(floor({x} / 86400) AS INTEGER))"

_FINNHUB_ITEMS = """
SELECT symbol, 'finnhub' AS provider,
  CASE WHEN e->>'url' IS NOT NULL AND e->>'url' <> '' THEN e->>'url' ELSE payload_id || ':' || i END AS item_id,
  """ + _EPOCH_DATE.format(x="TRY_CAST(e->>'datetime' AS DOUBLE)") + """ AS date,
  e->>'headline' AS headline, e->>'summary' AS summary, e->>'url' AS url, e->>'source' AS source
FROM (
  SELECT symbol, payload_id, i, json_extract(arr, '$[' || i || ']') AS e
  FROM (SELECT symbol, payload_id, CAST(payload AS JSON) AS arr FROM p) a,
       range(coalesce(json_array_length(arr), 0)::BIGINT) t(i)
)
"""

NEWS_FROM_FINNHUB_SQL = "WITH p AS (" + _LATEST_SQL.format(provider="finnhub") + ")" + _FINNHUB_ITEMS

_ARTICLE_ITEMS = """
SELECT symbol, provider,
  CASE WHEN e->>'url' IS NOT NULL AND e->>'url' <> '' THEN e->>'url' ELSE payload_id || ':' || i END AS item_id,
  TRY_CAST(substr(e->>'publishedAt', 1, 10) AS DATE) AS date,
  e->>'title' AS headline, e->>'description' AS summary, e->>'url' AS url,
  CASE WHEN json_type(e->'source') = 'OBJECT' THEN e->'source'->>'name' ELSE e->>'source' END AS source
FROM (
  SELECT symbol, provider, payload_id, i, json_extract(arts, '$[' || i || ']') AS e
  FROM (SELECT symbol, provider, payload_id, json_extract(payload, '$.articles') AS arts FROM p) a,
       range(coalesce(json_array_length(arts), 0)::BIGINT) t(i)
)
"""

NEWS_FROM_ARTICLES_SQL = """
WITH p AS (
  SELECT * FROM payloads WHERE provider IN ('newsapi', 'gnews')
  QUALIFY row_number() OVER (PARTITION BY provider, symbol ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT * FROM (""" + _ARTICLE_ITEMS + """) WHERE date IS NOT NULL
"""

POSTS_SCAN_SQL = r"""
WITH s AS (
  SELECT regexp_replace(symbol, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS symbol, payload_id, fetched_at,
         json_extract(payload, '$.data') AS d
  FROM payloads WHERE provider = 'social'
),
r AS (
  SELECT symbol, payload_id, fetched_at, json_extract(d, '$[' || i || ']') AS e
  FROM s, range(coalesce(json_array_length(d), 0)::BIGINT) t(i)
),
x AS (
  SELECT symbol, e->>'id' AS post_id,
         TRY_CAST(CASE WHEN regexp_matches(e->>'created_at', '(Z|[+-]\d\d:?\d\d)$') THEN e->>'created_at'
                       ELSE (e->>'created_at') || 'Z' END AS TIMESTAMPTZ) AS created_at,
         e->>'text' AS text, e->>'lang' AS lang, TRY_CAST(e->>'is_retweet' AS BOOLEAN) AS is_retweet,
         coalesce(CAST(TRY_CAST(e->'public_metrics'->>'like_count' AS DOUBLE) AS BIGINT), 0) AS likes,
         coalesce(CAST(TRY_CAST(e->'public_metrics'->>'retweet_count' AS DOUBLE) AS BIGINT), 0) AS retweets,
         fetched_at, payload_id
  FROM r WHERE e->>'id' IS NOT NULL
)
SELECT symbol, post_id, created_at,
       (DATE '1970-01-01' + CAST(floor(epoch(created_at) / 86400) AS INTEGER)) AS date,
       text, lang, is_retweet, likes, retweets
FROM x
QUALIFY row_number() OVER (PARTITION BY symbol, post_id ORDER BY fetched_at DESC, payload_id DESC) = 1
"""
