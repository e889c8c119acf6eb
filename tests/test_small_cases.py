"""Hand-worked cases of parsing, text and stored tables; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerframe.functions.text import tokens
from tickerframe.sources import payloads
from tickerframe.streaming import merge

T = dt.datetime(2024, 12, 1)
D = dt.date(2024, 1, 1)
PAYLOADS = (
    "payload_id long, provider string, symbol string, page int, range_start date, range_end date,"
    " fetched_at timestamp, payload string"
)


def test_token_edges_keep_only_letters_digits_emoji_and_apostrophes(spark):
    df = spark.createDataFrame([("`good` ^up^ \u00b4great\u00b4 \u00b0hot\u00b0 (\U0001f680) don't",)], "t string")
    assert df.select(tokens(F.col("t"))).first()[0] == ["good", "up", "great", "hot", "\U0001f680", "don't"]


def test_error_object_is_no_news_item(spark):
    rows = [(1, "finnhub", "AAA", 1, D, D, T, '{"error":"limit"}'), (2, "finnhub", "BBB", 1, D, D, T, '[{"headline":"x"}]')]
    got = payloads.news_from_finnhub(spark.createDataFrame(rows, PAYLOADS)).collect()
    assert [(r.symbol, r.headline) for r in got] == [("BBB", "x")]


def test_bare_year_is_no_date(spark):
    body = '{"Time Series (Daily)": {"2024": {"4. close": "1"}, "2024-03-05": {"4. close": "2"}}}'
    got = payloads.bars_from_av(spark.createDataFrame([(1, "av", "AAA", 1, D, D, T, body)], PAYLOADS)).collect()
    assert [(r.date, r.close) for r in got] == [(dt.date(2024, 3, 5), 2.0)]


def test_merge_survives_stop_between_write_and_switch(spark, tmp_path, monkeypatch):
    path, keys = str(tmp_path / "t"), ["k"]

    def rows(*values):
        return spark.createDataFrame(list(values), "k int, v string, at int")

    def stored():
        return sorted(tuple(r) for r in merge.latest_rows(spark, path, keys, ["at"]).collect())

    merge.merge_latest(spark, rows((1, "a", 1), (2, "b", 1)), path, keys, ["at"])
    # A compaction that was stopped leaves a folder without its end mark, which does not count.
    rows((9, "half", 9)).write.parquet(path + "/generation-1-stopped")
    (tmp_path / "t" / "generation-1-stopped" / "_SUCCESS").unlink()
    for _ in range(2):  # the batch is applied again after the stop
        merge.merge_latest(spark, rows((2, "c", 2), (3, "d", 2), (1, "old", 0)), path, keys, ["at"], most_files=1)
        assert stored() == [(1, "a", 1), (2, "c", 2), (3, "d", 2)]


def test_empty_update_makes_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        merge.latest_rows(spark, path, ["k"], ["at"])
    merge.merge_latest(spark, spark.createDataFrame([], "k int, at int"), path, ["k"], ["at"])
    assert merge.latest_rows(spark, path, ["k"], ["at"]).collect() == []
