"""Ticker files, wide frames, provider comparison, joins and the event study; all rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerframe.functions.joins import safe_left_join
from tickerframe.operators.events import news_event_study
from tickerframe.operators.prices import price_differences, reconcile_price_sources
from tickerframe.sources.wide import prices_wide

D = dt.date(2024, 1, 1)
T = dt.datetime(2024, 12, 1)


def test_wide_frames(spark):
    nan = float("nan")
    rows = [
        (1, 1, T, D, ["Adj Close|A", "Close|A", "Last Close|B", "Open|C", "close|E"], [1.0, 2.0, 3.0, 4.0, nan]),
        (2, 2, T + dt.timedelta(1), D, ["close|A"], [9.0]),
    ]
    df = spark.createDataFrame(rows, "row_id long, frame_id long, fetched_at timestamp, day date, labels array<string>, cells array<double>")
    got = {r.symbol: (r.close, r.adj_close) for r in prices_wide(df).collect()}
    assert got == {"A": (9.0, None), "B": (3.0, None)}


def test_wide_frames_with_thousands_of_tickers(spark):
    labels = [f"{m}|T{i}" for i in range(5000) for m in ("Open", "Close")]
    row = [(1, 1, T, D, labels, [1.0] * len(labels))]
    df = spark.createDataFrame(row, "row_id long, frame_id long, fetched_at timestamp, day date, labels array<string>, cells array<double>")
    assert prices_wide(df).count() == 5000


def test_left_join_keeps_rows_and_clashing_columns(spark):
    left = spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], "k string, v int")
    right = spark.createDataFrame([("A", 10, 5), ("A", 11, 6), (None, 12, 7)], "k string, v int, w int")
    got = safe_left_join(left, right, "k")
    assert got.columns == ["k", "v", "v_right", "w"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(
        map(str, [("A", 1, 10, 5), ("A", 1, 11, 6), ("B", 2, None, None), (None, 3, None, None)])
    )
    assert safe_left_join(left, right.drop("k"), "k").columns == ["k", "v"]
    assert safe_left_join(left, right.limit(0), "k").count() == 3


def test_provider_comparison(spark):
    quotes = spark.createDataFrame(
        [(" A", D + dt.timedelta(i), 1.0, 1.0, 1.0, c, None, 1.0, T) for i, c in enumerate([10.0, 20.0, 30.0])],
        "symbol string, day date, open double, high double, low double, close double, adj_close double, volume double, fetched_at timestamp",
    )
    body = '{"historical": [{"date": "2024-01-02", "close": 20.01}, {"date": "2024-01-03", "close": 33}, {"date": "2024-02-01", "close": 1}]}'
    payloads = spark.createDataFrame(
        [(1, "fmp", "A", 1, D, D, T, body)],
        "payload_id long, provider string, symbol string, page int, range_start date, range_end date, fetched_at timestamp, payload string",
    )
    got = reconcile_price_sources(price_differences(quotes, payloads)).collect()
    assert [tuple(r)[:9] for r in got] == [("A", "primary", "fmp", 2, 1, 1, 1, dt.date(2024, 1, 3), dt.date(2024, 1, 3))]
    assert got[0].max_diff_pct == pytest.approx(10.0)


def test_event_study_by_hand(spark):
    days = [D + dt.timedelta(2 * i) for i in range(9)]
    bars = [("A", d, c) for d, c in zip(days, [1, 2, 2, 4, 4, 4, 8, 8, 8], strict=True)] + [("B", d, 1.0) for d in days]
    bars = spark.createDataFrame([(s, d, float(c)) for s, d, c in bars], "symbol string, date date, close double")
    # One event lies between two bars, another on the later one, and a third past the last bar.
    news = [("A", days[3] - dt.timedelta(1), 1), ("A", days[3], 2), ("A", days[8] + dt.timedelta(3), 1)]
    news = spark.createDataFrame(news, "symbol string, date date, earnings_event int")
    for other in ("merger", "regulation", "product", "macro"):
        news = news.withColumn(f"{other}_event", F.lit(0))
    got = {(r.event, r.offset): (r.n, r.mean_ar, r.mean_car) for r in news_event_study(bars, news, 1, 2).collect()}
    # A's close doubles at the event; the market mean halves the return.
    path = {-1: (1, 0.0, 0.0), 0: (1, 0.5, 0.5), 1: (1, 0.0, 0.5), 2: (1, 0.0, 0.5)}
    assert got == {(event, k): v for event in ("any", "earnings") for k, v in path.items()}
