import datetime as dt

import pytest

from tests.oracle import assert_same
from tickerframe.operators import cleaning
from tickerframe.plans import jobs


@pytest.mark.parametrize(
    "name, sql, key",
    [
        ("fill_gaps", cleaning.FILL_GAPS_SQL, ["symbol", "date"]),
        ("history_gate", cleaning.HISTORY_GATE_SQL, ["symbol"]),
    ],
)
def test_matches_sql(spark, sf001, name, sql, key):
    assert_same(getattr(jobs, name)(spark, sf001), sql, sf001, key)


def test_fill_forward_then_back(spark):
    d0 = dt.date(2024, 1, 1)
    rows = [("S", d0 + dt.timedelta(days=i), v) for i, v in enumerate([None, 2.0, None, 5.0, None])]
    df = spark.createDataFrame(rows, "symbol string, date date, close double")
    got = cleaning.fill_forward_back(df, ["close"]).orderBy("date").collect()
    assert [r.close for r in got] == [2, 2, 2, 5, 5]
