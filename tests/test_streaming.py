"""Incremental and streaming merges: batching, repeats and restarts must not change the result."""

import datetime as dt
import os

import pytest

from tests.oracle import assert_same
from tickerframe.sources.quotes import BARS_FROM_QUOTES_SQL
from tickerframe.streaming import jobs as stream_jobs
from tickerframe.streaming.upsert import apply_loads

CANONICAL = f"SELECT * EXCLUDE (provider) FROM ({BARS_FROM_QUOTES_SQL})"


def test_upsert_in_batches_with_repeat_equals_canonical(spark, sf001, tmp_path):
    quotes = spark.read.parquet(os.path.join(sf001, "quotes.parquet"))
    loads = sorted(r.fetched_at for r in quotes.select("fetched_at").distinct().collect())
    cut = loads[len(loads) // 2]
    table, log = str(tmp_path / "bars"), str(tmp_path / "log")
    apply_loads(spark, quotes.filter(quotes.fetched_at <= cut), table, log)
    apply_loads(spark, quotes.filter(quotes.fetched_at <= cut), table, log)  # the same loads again
    out = apply_loads(spark, quotes, table, log)
    assert_same(out.withColumnRenamed("updated_at", "fetched_at"), CANONICAL, sf001, ["symbol", "date"])


def test_newer_load_replaces_and_older_never_does(spark, tmp_path):
    t1, t2 = dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 2)
    schema = (
        "symbol string, day date, open double, high double, low double, close double, adj_close double,"
        " volume double, fetched_at timestamp"
    )
    d = dt.date(2024, 11, 29)
    new = spark.createDataFrame([(" AAA", d, 1.0, 1.0, 1.0, 2.0, None, 5.0, t2)], schema)
    old = spark.createDataFrame([("AAA", d, 1.0, 1.0, 1.0, 1.0, None, float("nan"), t1)], schema)
    table, log = str(tmp_path / "bars"), str(tmp_path / "log")
    apply_loads(spark, new, table, log)
    out = apply_loads(spark, old, table, log).collect()
    assert len(out) == 1 and out[0].close == 2.0 and out[0].symbol == "AAA"


def test_bar_stream_resumes_after_stop(spark, sf001, tmp_path):
    quotes = spark.read.parquet(os.path.join(sf001, "quotes.parquet"))
    src = str(tmp_path / "landing")
    loads = sorted(r.fetched_at for r in quotes.select("fetched_at").distinct().collect())
    half = loads[len(loads) // 2]
    quotes.filter(quotes.fetched_at > half).write.parquet(src + "/part2")
    table, ckpt = str(tmp_path / "bars"), str(tmp_path / "ckpt")
    stream_jobs.stream_bar_upsert(spark, src + "/part2", quotes.schema, table, ckpt + "/a")
    # A second source folder arrives later, with older loads; a restart on the same checkpoint
    # processes nothing twice.
    quotes.filter(quotes.fetched_at <= half).write.parquet(src + "/part1")
    stream_jobs.stream_bar_upsert(spark, src + "/part2", quotes.schema, table, ckpt + "/a")
    out = stream_jobs.stream_bar_upsert(spark, src + "/part1", quotes.schema, table, ckpt + "/b")
    assert_same(out, CANONICAL, sf001, ["symbol", "date"])


def test_post_counts_stream_equals_batch(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from tickerframe.sources.payloads import posts_scan

    payloads = spark.read.parquet(os.path.join(sf001, "payloads.parquet"))
    out = stream_jobs.stream_post_counts(
        spark, os.path.join(sf001, "payloads.parquet"), payloads.schema, str(tmp_path / "posts"), str(tmp_path / "c")
    )
    want = posts_scan(payloads).groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("likes").alias("likes"), F.sum("retweets").alias("retweets")
    )
    assert sorted(out.collect()) == sorted(want.collect())


def test_news_stream_keeps_newest_copy(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from tickerframe.sources.payloads import articles_from_payloads, finnhub_from_payloads

    payloads = spark.read.parquet(os.path.join(sf001, "payloads.parquet"))
    out = stream_jobs.stream_news_items(
        spark, os.path.join(sf001, "payloads.parquet"), payloads.schema, str(tmp_path / "news"), str(tmp_path / "c")
    )
    keep = ("fetched_at", "payload_id")
    news = payloads.filter(F.col("provider").isin("finnhub", "newsapi", "gnews"))
    items = finnhub_from_payloads(news.filter("provider = 'finnhub'"), keep).unionByName(
        articles_from_payloads(news.filter("provider <> 'finnhub'"), keep)
    )
    assert out.count() == items.select("symbol", "item_id").distinct().count()
    # Brute force: for every key the stored row is the one of the greatest (fetched_at, payload_id).
    best = {}
    for r in items.collect():
        k = (r.symbol, r.item_id)
        if k not in best or (r.fetched_at, r.payload_id) > (best[k].fetched_at, best[k].payload_id):
            best[k] = r
    for r in out.collect():
        b = best[(r.symbol, r.item_id)]
        assert (r.provider, r.date, r.headline, r.url) == (b.provider, b.date, b.headline, b.url)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approximate_aggregates_within_bounds(spark, data_root, tables):
    from pyspark.sql import functions as F

    from tickerframe.operators import approx
    from tickerframe.operators.prices import land_price_bars
    from tickerframe.sources.payloads import posts_scan

    d = os.path.join(data_root, tables)
    payloads = spark.read.parquet(os.path.join(d, "payloads.parquet"))
    posts = posts_scan(payloads, with_author=True)
    est = approx.distinct_authors(posts)
    exact = posts.filter(F.col("author_id").isNotNull()).groupBy("symbol", "date").agg(
        F.count_distinct("author_id").alias("exact")
    )
    rows = est.join(exact, ["symbol", "date"], "full").collect()
    assert rows and all(r.authors is not None and r.exact is not None for r in rows)
    assert all(r.authors == r.exact for r in rows if r.exact < 100)
    bars = land_price_bars(spark.read.parquet(os.path.join(d, "quotes.parquet")), payloads)
    q = approx.return_quantiles(bars).collect()
    r = approx.daily_returns(bars).groupBy("symbol").agg(F.sort_array(F.collect_list("r")).alias("rs")).collect()
    rs = {x.symbol: x.rs for x in r}
    for row in q:
        vals = rs[row.symbol]
        n = len(vals)
        assert row.n == n
        for p, v in [(0.01, row.q01), (0.05, row.q05), (0.5, row.q50), (0.95, row.q95)]:
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
