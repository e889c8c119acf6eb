import pytest

from tests.oracle import assert_same
from tickerframe.operators import baselines
from tickerframe.plans import jobs


@pytest.mark.parametrize(
    "name, sql, key",
    [
        ("naive_forecast_metrics", baselines.NAIVE_FORECAST_METRICS_SQL, ["symbol"]),
        ("direction_sign_rate", baselines.DIRECTION_SIGN_RATE_SQL, ["symbol"]),
        ("member_metrics", baselines.MEMBER_METRICS_SQL, ["symbol", "member"]),
        ("ensemble_metrics", baselines.ENSEMBLE_METRICS_SQL, ["symbol", "member"]),
        ("ensemble_mean_std", baselines.ENSEMBLE_MEAN_STD_SQL, ["symbol", "date"]),
        ("forecast_band", baselines.FORECAST_BAND_SQL, ["symbol", "date"]),
        ("weighted_ensemble", baselines.WEIGHTED_ENSEMBLE_SQL, ["symbol", "date"]),
    ],
)
def test_matches_sql(spark, sf001, name, sql, key):
    assert_same(getattr(jobs, name)(spark, sf001), sql, sf001, key, tol=1e-7)


def test_hand_worked_direction(spark):
    import datetime as dt

    from tickerframe.operators.metrics import regression_metrics, sign_match_rate

    d0 = dt.date(2024, 1, 1)
    rows = [("S", d0 + dt.timedelta(days=i), y, p) for i, (y, p) in enumerate([(1.0, 2.0), (1.0, 1.0), (2.0, 3.0)])]
    df = spark.createDataFrame(rows, "symbol string, date date, y double, p double")
    assert regression_metrics(df, ["symbol"]).first().direction_up_pct == 100.0
    assert sign_match_rate(df, ["symbol"]).first().rate == 0.5
