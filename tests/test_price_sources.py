from tests.oracle import assert_same
from tickerframe.operators.prices import LAND_PRICE_BARS_SQL
from tickerframe.plans import jobs
from tickerframe.sources.payloads import BARS_FROM_AV_SQL, BARS_FROM_FMP_SQL
from tickerframe.sources.quotes import BARS_FROM_QUOTES_SQL


def test_bars_from_quotes(spark, sf001):
    assert_same(jobs.bars_from_quotes(spark, sf001), BARS_FROM_QUOTES_SQL, sf001, ["symbol", "date"])


def test_bars_from_fmp(spark, sf001):
    assert_same(jobs.bars_from_fmp(spark, sf001), BARS_FROM_FMP_SQL, sf001, ["symbol", "date"])


def test_bars_from_av(spark, sf001):
    assert_same(jobs.bars_from_av(spark, sf001), BARS_FROM_AV_SQL, sf001, ["symbol", "date"])


def test_land_price_bars(spark, sf001):
    assert_same(jobs.land_price_bars(spark, sf001), LAND_PRICE_BARS_SQL, sf001, ["symbol", "date"])
