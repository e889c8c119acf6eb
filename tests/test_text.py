import pytest

from tests.oracle import assert_same
from tickerframe.operators import text as text_ops
from tickerframe.plans import jobs
from tickerframe.sources import payloads


@pytest.mark.parametrize(
    "name, sql, key",
    [
        ("news_from_finnhub", payloads.NEWS_FROM_FINNHUB_SQL, ["symbol", "item_id"]),
        ("news_from_articles", payloads.NEWS_FROM_ARTICLES_SQL, ["provider", "symbol", "item_id"]),
        ("posts_scan", payloads.POSTS_SCAN_SQL, ["symbol", "post_id"]),
        ("land_news_items", text_ops.LAND_NEWS_ITEMS_SQL, ["symbol", "item_id"]),
        ("clean_text", text_ops.CLEAN_TEXT_SQL, ["symbol", "item_id"]),
        ("event_flags", text_ops.EVENT_FLAGS_SQL, ["symbol", "item_id"]),
        ("text_sentiment", text_ops.TEXT_SENTIMENT_SQL, ["kind", "symbol", "item_id"]),
        ("news_daily", text_ops.NEWS_DAILY_SQL, ["symbol", "date"]),
        ("land_social_posts", text_ops.LAND_SOCIAL_POSTS_SQL, ["symbol", "post_id"]),
        ("posts_daily", text_ops.POSTS_DAILY_SQL, ["symbol", "date"]),
        ("join_news", text_ops.JOIN_NEWS_SQL, ["symbol", "date"]),
        ("join_posts", text_ops.JOIN_POSTS_SQL, ["symbol", "date"]),
    ],
)
def test_matches_sql(spark, sf001, name, sql, key):
    assert_same(getattr(jobs, name)(spark, sf001), sql, sf001, key)
