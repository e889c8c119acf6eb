import datetime as dt

import pytest

from tests.oracle import assert_same
from tickerframe.operators import prices
from tickerframe.plans import jobs
from tickerframe.sources import snapshots


@pytest.mark.parametrize(
    "name, sql, key",
    [
        ("validate_bars", prices.VALIDATE_BARS_SQL, ["symbol"]),
        ("bar_anomalies", prices.BAR_ANOMALIES_SQL, ["symbol", "date", "rule"]),
        ("bar_revisions", prices.BAR_REVISIONS_SQL, ["symbol", "day"]),
        ("fresh_snapshots", snapshots.FRESH_SNAPSHOTS_SQL, ["provider", "symbol", "page"]),
        ("refresh_due", snapshots.REFRESH_DUE_SQL, ["provider", "symbol", "page"]),
    ],
)
def test_matches_sql(spark, sf001, name, sql, key):
    assert_same(getattr(jobs, name)(spark, sf001), sql, sf001, key)


def test_weekday_gap_counts_weekends_out(spark):
    rows = [("S", dt.date(2024, 1, 5)), ("S", dt.date(2024, 1, 8)), ("S", dt.date(2024, 1, 16)),
            ("S", dt.date(2024, 1, 22))]
    bars = spark.createDataFrame(rows, "symbol string, date date").selectExpr(
        "*", "1.0 as open", "1.0 as high", "1.0 as low", "1.0 as close", "1.0 as adj_close", "1.0 as volume"
    )
    got = {(r.date, r.rule) for r in prices.bar_anomalies(bars).collect()}
    # Fri -> Mon is 1 weekday, Mon -> next Tue is 6, Tue -> Mon is 4.
    assert got == {(dt.date(2024, 1, 16), "gap")}
