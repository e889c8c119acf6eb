"""News and social text: landing windows, cleaning, sentiment, event flags and daily features.

Sentiment follows the lexicon-and-rules scheme of Hutto and Gilbert (ICWSM 2014): word
valences from a caller-supplied lexicon, a degree word ("booster") just before a word
shifts it away from zero, a negation among the three tokens before it flips and damps it
by 0.74, and the sum S is normalised to S / sqrt(S^2 + 15). Scoring is a token explode,
a lexicon join and a per-text collection of the lexicon hits, on which the look-back rules
are array expressions, so texts are scored in parallel with no Python in the path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.functions.columns import utc_date
from tickerframe.functions.text import clean_text as clean_text_col
from tickerframe.functions.text import event_flag_columns, tokens
from tickerframe.sources.payloads import NEWS_COLUMNS, news_from_articles, news_from_finnhub

TEXT_HISTORY_DAYS = 400
PERIOD_DAYS = 730
# How far back each news provider can serve items, in days before as_of.
NEWS_PROVIDER_DAYS = {"finnhub": 365, "newsapi": 30, "gnews": 30}
NEWS_PROVIDER_PRIORITY = {"finnhub": 1, "newsapi": 2, "gnews": 3}
GNEWS_MAX_ITEMS = 100
POST_DAYS = 6
POST_MAX_ITEMS = 500
NEGATION_SCALE = -0.74
NORMALIZE_ALPHA = 15.0
EVENT_COLUMNS = ["earnings_event", "merger_event", "regulation_event", "product_event", "macro_event"]


def _literal_map(d: dict) -> F.Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def latest_fetch(payloads: DataFrame):
    """Scalar subquery: the greatest ``fetched_at`` of the landed payloads."""
    return payloads.agg(F.max("fetched_at")).scalar()


def land_news_items(
    payloads: DataFrame,
    end: dt.date | str | None = None,
    start: dt.date | str | None = None,
    as_of: dt.date | str | None = None,
    history_days: int = TEXT_HISTORY_DAYS,
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Per symbol, the news items of its first non-empty provider inside the text window.

    The window ends at ``end`` and starts at the latest of ``start``, ``end - history_days``
    and the provider's reach before ``as_of``; gnews keeps only its newest 100 items per
    symbol. Providers are never mixed within a symbol.
    """
    end_c = F.lit(end).cast("date") if end is not None else utc_date(latest_fetch(payloads))
    start_c = F.lit(start).cast("date") if start is not None else F.date_sub(end_c, period_days)
    as_of_c = F.lit(as_of).cast("date") if as_of is not None else end_c
    items = news_from_finnhub(payloads).unionByName(news_from_articles(payloads))
    reach = F.date_sub(as_of_c, _literal_map(NEWS_PROVIDER_DAYS)[F.col("provider")])
    lo = F.greatest(start_c, F.date_sub(end_c, history_days), reach)
    kept = items.filter((F.col("date") <= end_c) & (F.col("date") >= lo))
    newest = Window.partitionBy("symbol").orderBy(F.col("date").desc(), F.col("item_id"))
    gnews = (
        kept.filter(F.col("provider") == "gnews")
        .withColumn("rn", F.row_number().over(newest))
        .filter(F.col("rn") <= GNEWS_MAX_ITEMS)
        .drop("rn")
    )
    kept = kept.filter(F.col("provider") != "gnews").unionByName(gnews)
    kept = kept.withColumn("priority", _literal_map(NEWS_PROVIDER_PRIORITY)[F.col("provider")])
    chosen = kept.groupBy("symbol").agg(F.min("priority").alias("priority"))
    return kept.join(chosen, ["symbol", "priority"], "left_semi").select(*NEWS_COLUMNS)


def news_clean_text(news: DataFrame) -> DataFrame:
    return news.select("symbol", "item_id", clean_text_col(F.col("headline"), F.col("summary")).alias("clean"))


def event_flags(news: DataFrame) -> DataFrame:
    return news.select("symbol", "item_id", *event_flag_columns(F.col("headline")))


def lexicon_by_token(lexicon: DataFrame) -> DataFrame:
    """One ``(token, lex_kind, lex_valence)`` row per lower-cased token.

    Entries that differ only in case keep the one whose original spelling sorts first, so
    the join below never repeats a text position.
    """
    entry = F.min_by(F.struct(F.col("kind").alias("lex_kind"), F.col("valence").alias("lex_valence")), F.col("token"))
    return lexicon.groupBy(F.lower("token").alias("token")).agg(entry.alias("e")).select("token", "e.*")


def score_texts(texts: DataFrame, lexicon: DataFrame, id_cols: list[str], text_col: str = "text") -> DataFrame:
    """Compound lexicon sentiment in [-1, 1] per text; texts with no lexicon word score 0.

    Tokens are exploded and joined to the lexicon, and only the hits ``(pos, kind, valence)``
    are collected back per text. A text's tokens stay in the partition of its row, so the
    collection is combined map-side and the shuffle carries one short row per text rather
    than every token. The rules look back one to three token positions; with the hits sorted
    by position those are at most the three hits before, read by index.
    """
    tok = texts.select(*id_cols, F.posexplode_outer(tokens(F.col(text_col))).alias("pos", "token"))
    j = tok.join(lexicon_by_token(lexicon), "token", "left")
    hit = F.when(F.col("lex_kind").isNotNull(), F.struct("pos", "lex_kind", "lex_valence"))
    hits = j.groupBy(*id_cols).agg(F.array_sort(F.collect_list(hit)).alias("h"))

    def valence(x, i):
        def back(k):
            return F.get(F.col("h"), i - k)

        prev1 = back(1)
        boost = F.when(
            (prev1["pos"] == x["pos"] - 1) & (prev1["lex_kind"] == "booster"), prev1["lex_valence"]
        )
        negated = F.lit(False)
        for k in (1, 2, 3):
            p = back(k)
            negated = negated | F.coalesce(
                (p["pos"] >= x["pos"] - 3) & (p["lex_kind"] == "negation"), F.lit(False)
            )
        v = F.when(x["lex_kind"] == "word", x["lex_valence"])
        v = v + F.coalesce(boost * F.signum(v), F.lit(0.0))
        return F.when(negated, F.lit(NEGATION_SCALE) * v).otherwise(v)

    values = F.transform(F.col("h"), valence)
    s = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))
    return hits.select(*id_cols, (s / F.sqrt(s * s + F.lit(NORMALIZE_ALPHA))).alias("score"))


def land_social_posts(
    posts: DataFrame,
    lexicon: DataFrame,
    as_of=None,
    days: int = POST_DAYS,
    max_items: int = POST_MAX_ITEMS,
) -> DataFrame:
    """Relevant recent posts per symbol (English, not retweets, naming the symbol and
    "stock", within ``days`` before ``as_of``), the newest ``max_items``, with sentiment.

    ``as_of`` is a timestamp or a timestamp column (for example a scalar subquery).
    """
    as_of_c = as_of if isinstance(as_of, F.Column) else F.lit(as_of).cast("timestamp")
    low = F.lower(F.col("text"))
    retweet = F.coalesce(F.col("is_retweet"), F.lit(False)) | F.coalesce(
        F.col("text").startswith("RT @"), F.lit(False)
    )
    relevant = posts.filter(
        (F.col("lang") == "en")
        & ~retweet
        & F.contains(low, F.lower(F.col("symbol")))
        & F.contains(low, F.lit("stock"))
        & (F.col("created_at") >= as_of_c - F.expr(f"INTERVAL {days} DAYS"))
        & (F.col("created_at") <= as_of_c)
    )
    newest = Window.partitionBy("symbol").orderBy(F.col("created_at").desc(), F.col("post_id"))
    capped = relevant.withColumn("rn", F.row_number().over(newest)).filter(F.col("rn") <= max_items)
    scores = score_texts(capped.select("symbol", "post_id", "text"), lexicon, ["symbol", "post_id"])
    return capped.join(scores, ["symbol", "post_id"]).select(
        "symbol", "post_id", "created_at", "date", "text", "likes", "retweets",
        F.col("score").alias("sentiment"),
    )


def _with_lags(daily: DataFrame, cols: list[str]) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("date")
    back3 = w.rowsBetween(-3, -1)
    out = daily
    for c in cols:
        out = out.withColumn(f"{c}_lag1", F.coalesce(F.lag(c, 1).over(w).cast("double"), F.lit(0.0)))
        out = out.withColumn(
            f"{c}_lag3",
            F.when(F.count(F.lit(1)).over(back3) == 3, F.avg(c).over(back3)).otherwise(F.lit(0.0)),
        )
    return out


def news_daily(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per symbol and news day: mean sentiment, item count, event sums and their lags."""
    scored = score_texts(news_clean_text(news), lexicon, ["symbol", "item_id"], "clean")
    items = news.select("symbol", "item_id", "date", *event_flag_columns(F.col("headline")))
    items = items.join(scored, ["symbol", "item_id"], "left")
    daily = items.groupBy("symbol", "date").agg(
        F.avg("score").alias("news_sentiment"),
        F.count(F.lit(1)).alias("news_count"),
        *[F.sum(c).cast("long").alias(c) for c in EVENT_COLUMNS],
    )
    out = _with_lags(daily, ["news_sentiment", "news_count"])
    return out.select(
        "symbol", "date", "news_sentiment", "news_count", *EVENT_COLUMNS,
        "news_sentiment_lag1", "news_sentiment_lag3", "news_count_lag1", "news_count_lag3",
    )


def posts_daily(posts: DataFrame) -> DataFrame:
    """Per symbol and post day: mean sentiment, post count, likes, retweets and lags."""
    daily = posts.groupBy("symbol", "date").agg(
        F.avg("sentiment").alias("tweet_sentiment"),
        F.count(F.lit(1)).alias("tweet_count"),
        F.sum("likes").cast("long").alias("tweet_likes"),
        F.sum("retweets").cast("long").alias("retweet_count"),
    )
    out = _with_lags(daily, ["tweet_sentiment", "tweet_count"])
    return out.select(
        "symbol", "date", "tweet_sentiment", "tweet_count", "tweet_likes", "retweet_count",
        "tweet_sentiment_lag1", "tweet_sentiment_lag3", "tweet_count_lag1", "tweet_count_lag3",
    )


def join_daily(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Bars left-joined to all daily text features on the exact (symbol, date)."""
    return bars.join(daily, ["symbol", "date"], "left")


# ---- reference statements in DuckDB SQL (default parameters) ---------------------------


def _sql_parts():
    from tickerframe.sources.payloads import (
        _ARTICLE_ITEMS,
        _FINNHUB_ITEMS,
        _LATEST_SQL,
        POSTS_SCAN_SQL,
    )

    return _ARTICLE_ITEMS, _FINNHUB_ITEMS, _LATEST_SQL, POSTS_SCAN_SQL


_ART, _FIN, _LATEST, _POSTS = _sql_parts()

LAND_NEWS_ITEMS_SQL = (
    """
WITH pf AS (""" + _LATEST.format(provider="finnhub") + """),
pa AS (
  SELECT * FROM payloads WHERE provider IN ('newsapi', 'gnews')
  QUALIFY row_number() OVER (PARTITION BY provider, symbol ORDER BY fetched_at DESC, payload_id DESC) = 1
),
fin AS (""" + _FIN.replace("FROM p)", "FROM pf)") + """),
art AS (SELECT * FROM (""" + _ART.replace("FROM p)", "FROM pa)") + """) WHERE date IS NOT NULL),
b AS (SELECT (DATE '1970-01-01' + CAST(floor(epoch(max(fetched_at)) / 86400) AS INTEGER)) AS e FROM payloads),
items AS (SELECT * FROM fin UNION ALL SELECT * FROM art),
kept AS (
  SELECT items.* FROM items, b
  WHERE date <= b.e
    AND date >= greatest(b.e - INTERVAL 730 DAY, b.e - INTERVAL 400 DAY,
                         b.e - CASE provider WHEN 'finnhub' THEN INTERVAL 365 DAY ELSE INTERVAL 30 DAY END)
),
capped AS (
  SELECT * FROM kept WHERE provider <> 'gnews'
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC, item_id) AS rn
    FROM kept WHERE provider = 'gnews'
  ) WHERE rn <= 100
),
pr AS (SELECT *, CASE provider WHEN 'finnhub' THEN 1 WHEN 'newsapi' THEN 2 ELSE 3 END AS priority FROM capped)
SELECT symbol, provider, item_id, date, headline, summary, url, source FROM pr
WHERE priority = (SELECT min(priority) FROM pr p2 WHERE p2.symbol = pr.symbol)
"""
)

_CLEAN = (
    r"CASE WHEN headline IS NULL THEN 'nan' ELSE regexp_replace(lower(headline || ' ' || coalesce(summary, '')),"
    r" '[^\p{L}\p{N}_\s\p{Z}\x{0B}\x{85}]', '', 'g') END"
)

CLEAN_TEXT_SQL = f"SELECT symbol, item_id, {_CLEAN} AS clean FROM ({LAND_NEWS_ITEMS_SQL})"

_KEYWORDS_SQL = {
    "earnings": ["earnings", "results", "eps", "profit", "q1", "q2", "q3", "q4", "quarterly"],
    "merger": ["acquisition", "merge", "takeover", "buyout", "acquire"],
    "regulation": ["regulator", "doj", "ftc", "lawsuit", "investigation", "sec"],
    "product": ["launch", "release", "new product", "announce", "unveil"],
    "macro": ["fed", "interest rate", "inflation", "cpi", "unemployment"],
}


def _flag_sql(name: str) -> str:
    hits = " OR ".join(f"contains(lower(headline), '{k}')" for k in _KEYWORDS_SQL[name])
    return f"CAST(coalesce({hits}, false) AS INTEGER) AS {name}_event"


EVENT_FLAGS_SQL = (
    "SELECT symbol, item_id, " + ", ".join(_flag_sql(n) for n in _KEYWORDS_SQL) + f" FROM ({LAND_NEWS_ITEMS_SQL})"
)

# The apostrophe is doubled to quote it inside the SQL string literal.
_EDGE = r"[^\p{L}\p{N}\x{2300}-\x{23FF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{1F000}-\x{1FAFF}\x{200D}\x{FE0F}''\x{2019}]"


def _score_sql(texts: str) -> str:
    """Score ``texts(kind, symbol, item_id, text)`` with the lexicon view."""
    return f"""
WITH tx AS ({texts}),
tk AS (
  SELECT kind, symbol, item_id,
         list_filter(list_transform(regexp_split_to_array(lower(coalesce(text, '')), '[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+'),
                                    lambda t: regexp_replace(t, '^{_EDGE}+|{_EDGE}+$', '', 'g')), lambda t: t <> '') AS toks
  FROM tx
),
u AS (
  SELECT kind, symbol, item_id, toks[i] AS token, i AS pos
  FROM tk, range(1, len(toks) + 1) r(i)
),
j AS (
  SELECT u.*, l.kind AS lk, l.valence AS lv FROM u LEFT JOIN lexicon l ON l.token = u.token
),
w AS (
  SELECT *,
    lag(lk, 1) OVER s AS k1, lag(lk, 2) OVER s AS k2, lag(lk, 3) OVER s AS k3, lag(lv, 1) OVER s AS v1
  FROM j WINDOW s AS (PARTITION BY kind, symbol, item_id ORDER BY pos)
),
v AS (
  SELECT kind, symbol, item_id,
    CASE WHEN lk = 'word' THEN
      (lv + coalesce(CASE WHEN k1 = 'booster' THEN v1 END * sign(lv), 0))
      * CASE WHEN coalesce(k1 = 'negation', false) OR coalesce(k2 = 'negation', false)
                  OR coalesce(k3 = 'negation', false) THEN -0.74 ELSE 1 END
    END AS v
  FROM w
),
s AS (SELECT kind, symbol, item_id, coalesce(sum(v), 0) AS s FROM v GROUP BY ALL)
SELECT tx.kind, tx.symbol, tx.item_id, coalesce(s.s / sqrt(s.s * s.s + 15), 0) AS score
FROM tx LEFT JOIN s USING (kind, symbol, item_id)
"""


TEXT_SENTIMENT_SQL = _score_sql(
    f"SELECT 'news' AS kind, symbol, item_id, {_CLEAN} AS text FROM ({LAND_NEWS_ITEMS_SQL})"
    f" UNION ALL SELECT 'post' AS kind, symbol, post_id AS item_id, text FROM ({_POSTS})"
)

NEWS_DAILY_SQL = f"""
WITH n AS ({LAND_NEWS_ITEMS_SQL}),
sc AS ({_score_sql(f"SELECT 'news' AS kind, symbol, item_id, {_CLEAN} AS text FROM n")}),
f AS (SELECT symbol, item_id, {", ".join(_flag_sql(x) for x in _KEYWORDS_SQL)} FROM n),
d AS (
  SELECT n.symbol, n.date, avg(sc.score) AS news_sentiment, count(*) AS news_count,
    {", ".join(f"CAST(sum(f.{x}_event) AS BIGINT) AS {x}_event" for x in _KEYWORDS_SQL)}
  FROM n JOIN sc USING (symbol, item_id) JOIN f USING (symbol, item_id)
  GROUP BY n.symbol, n.date
)
SELECT symbol, date, news_sentiment, news_count, {", ".join(f"{x}_event" for x in _KEYWORDS_SQL)},
  coalesce(lag(news_sentiment) OVER o, 0) AS news_sentiment_lag1,
  CASE WHEN count(*) OVER t3 = 3 THEN avg(news_sentiment) OVER t3 ELSE 0 END AS news_sentiment_lag3,
  coalesce(CAST(lag(news_count) OVER o AS DOUBLE), 0) AS news_count_lag1,
  CASE WHEN count(*) OVER t3 = 3 THEN avg(news_count) OVER t3 ELSE 0 END AS news_count_lag3
FROM d
WINDOW o AS (PARTITION BY symbol ORDER BY date),
       t3 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""

LAND_SOCIAL_POSTS_SQL = f"""
WITH ps AS ({_POSTS}),
a AS (SELECT max(fetched_at) AS as_of FROM payloads),
rel AS (
  SELECT ps.* FROM ps, a
  WHERE lang = 'en'
    AND NOT (coalesce(is_retweet, false) OR coalesce(starts_with(text, 'RT @'), false))
    AND contains(lower(text), lower(symbol)) AND contains(lower(text), 'stock')
    AND created_at >= a.as_of - INTERVAL 6 DAY AND created_at <= a.as_of
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY created_at DESC, post_id) <= 500
),
sc AS ({_score_sql("SELECT 'post' AS kind, symbol, post_id AS item_id, text FROM rel")})
SELECT rel.symbol, rel.post_id, rel.created_at, rel.date, rel.text, rel.likes, rel.retweets, sc.score AS sentiment
FROM rel JOIN sc ON sc.symbol = rel.symbol AND sc.item_id = rel.post_id
"""

POSTS_DAILY_SQL = f"""
WITH d AS (
  SELECT symbol, date, avg(sentiment) AS tweet_sentiment, count(*) AS tweet_count,
         CAST(sum(likes) AS BIGINT) AS tweet_likes, CAST(sum(retweets) AS BIGINT) AS retweet_count
  FROM ({LAND_SOCIAL_POSTS_SQL}) GROUP BY symbol, date
)
SELECT symbol, date, tweet_sentiment, tweet_count, tweet_likes, retweet_count,
  coalesce(lag(tweet_sentiment) OVER o, 0) AS tweet_sentiment_lag1,
  CASE WHEN count(*) OVER t3 = 3 THEN avg(tweet_sentiment) OVER t3 ELSE 0 END AS tweet_sentiment_lag3,
  coalesce(CAST(lag(tweet_count) OVER o AS DOUBLE), 0) AS tweet_count_lag1,
  CASE WHEN count(*) OVER t3 = 3 THEN avg(tweet_count) OVER t3 ELSE 0 END AS tweet_count_lag3
FROM d
WINDOW o AS (PARTITION BY symbol ORDER BY date),
       t3 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""


def _bars_sql() -> str:
    from tickerframe.operators.prices import LAND_PRICE_BARS_SQL

    return LAND_PRICE_BARS_SQL


JOIN_NEWS_SQL = f"""
SELECT b.symbol, b.date, b.close, n.* EXCLUDE (symbol, date)
FROM ({_bars_sql()}) b LEFT JOIN ({NEWS_DAILY_SQL}) n USING (symbol, date)
"""

JOIN_POSTS_SQL = f"""
SELECT b.symbol, b.date, b.close, p.* EXCLUDE (symbol, date)
FROM ({_bars_sql()}) b LEFT JOIN ({POSTS_DAILY_SQL}) p USING (symbol, date)
"""
