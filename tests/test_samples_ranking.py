import pytest

from tests.oracle import assert_same
from tickerframe.operators import ranking, samples
from tickerframe.plans import jobs


@pytest.mark.parametrize(
    "name, sql, key",
    [
        ("minmax_fit", samples.MINMAX_FIT_SQL, ["symbol", "feature"]),
        ("minmax_scale", samples.MINMAX_SCALE_SQL, ["symbol", "date", "feature"]),
        ("chrono_split", samples.CHRONO_SPLIT_SQL, ["symbol", "date"]),
        ("validate_samples", samples.VALIDATE_SAMPLES_SQL, ["symbol"]),
        ("run_summary", samples.RUN_SUMMARY_SQL, ["symbol"]),
        ("top_returns", ranking.TOP_RETURNS_SQL, ["rank"]),
        ("summary_table", ranking.SUMMARY_TABLE_SQL, ["rank"]),
    ],
)
def test_matches_sql(spark, sf001, name, sql, key):
    assert_same(getattr(jobs, name)(spark, sf001), sql, sf001, key)


def test_top_returns_threshold_and_fallback(spark):
    returns = spark.createDataFrame(
        [("A", 1.0, 10.0), ("B", 1.0, 30.0), ("C", 1.0, 20.0)], "symbol string, current_price double, return_pct double"
    )
    uni = spark.createDataFrame([(0, "A", "a"), (1, "B", "b"), (2, "C", "c")], "position long, symbol string, name string")
    got = ranking.top_returns(returns, uni, min_return=20, top_n=2).orderBy("rank").collect()
    assert [(r.symbol, r.met_threshold) for r in got] == [("B", True), ("C", True)]
    got = ranking.top_returns(returns, uni, min_return=50, top_n=2).orderBy("rank").collect()
    assert [(r.symbol, r.met_threshold) for r in got] == [("A", False), ("B", False)]


def test_summary_rounds_like_printf(spark):
    ranked = spark.createDataFrame(
        [(1, "S", "N" * 31, 0.125, 0.0), (2, "T", "short", 1.005, 0.0)],
        "rank int, symbol string, name string, current_price double, return_pct double",
    )
    got = {r.symbol: r for r in ranking.summary_table(ranked).collect()}
    assert got["S"].current == "$0.12" and got["S"].name_text == "N" * 30 + "..."
    assert got["T"].current == "$1.00" and got["T"].return_text == "0.00%"
