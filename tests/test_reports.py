"""Report publishing, run outcomes, settings of the members and joins of clashing tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerframe.functions import estimators
from tickerframe.functions.joins import safe_left_join
from tickerframe.operators import ensemble, samples
from tickerframe.plans import analysis, reports


def test_a_run_that_stops_halfway_shows_no_report(spark, tmp_path):
    root, good = str(tmp_path), spark.range(3)
    period = spark.sql("SELECT DATE'2024-01-01' AS first_date, DATE'2024-12-31' AS last_date")
    with pytest.raises(FileNotFoundError):
        reports.read_report(spark, root, "summary")
    reports.publish({"summary": good, "detail": good}, period, root, "one")
    broken = good.select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        reports.publish({"summary": good, "detail": broken}, period, root, "two")
    assert [(r.run_id, r.first_date) for r in reports.published_runs(spark, root).collect()] == [("one", dt.date(2024, 1, 1))]
    assert {r.run_id for r in reports.read_report(spark, root, "summary").collect()} == {"one"}
    with pytest.raises(FileNotFoundError):
        reports.read_report(spark, root, "summary", "two")


def test_a_broken_symbol_names_its_stage_and_error(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(200)]
    rows = [(s, d, [float(i % 9), 1.0], ["close", "open"], float(i % 9), 0.0, 1.0) for s in ("GOOD", "FEW", "BROKEN") for i, d in enumerate(days)]
    kind = "symbol string, date date, v array<double>, features array<string>, close double, close_min double, close_range double"
    vectors = spark.createDataFrame([r for r in rows if r[0] != "FEW" or r[1] < days[80]], kind)
    vectors = vectors.withColumn("v", F.expr("IF(symbol = 'BROKEN' AND date = '2024-05-01', array(1.0D), v)"))  # a row of another length
    results = analysis.analyze_symbols(vectors, horizon=3)
    universe = spark.createDataFrame([(s,) for s in ("GOOD", "FEW", "BROKEN", "SHORT", "ABSENT", "GOOD")], "symbol string")
    bars = vectors.select("symbol", "close").union(spark.createDataFrame([("SHORT", 1.0)], "symbol string, close double"))
    got = {r.symbol: (r.stage, r.reason) for r in analysis.run_outcomes(universe, bars, results).collect()}
    assert got["BROKEN"][0] == "training" and "ValueError" in got.pop("BROKEN")[1]
    assert got == {"GOOD": ("done", None), "FEW": ("samples", "20 samples are too few"), "SHORT": ("history", "1 closes are too few"),
                   "ABSENT": ("prices", "no price bars")}


def test_settings_reach_the_members(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(200)]
    close = np.random.default_rng(1).random(200)
    vectors = spark.createDataFrame([("A", d, [float(c)], ["close"]) for d, c in zip(days, close, strict=True)],
                                    "symbol string, date date, v array<double>, features array<string>")
    split = samples.chrono_split(vectors)

    def fitted(config):
        models = ensemble.train_ensemble(vectors, split, members=["ridge_lags", "gd_window"], config=config)
        return {r.member: r for r in models.collect()}

    usual, other = fitted(None), fitted('{"ridge_penalty": 1000, "lags": 3, "max_epochs": 2}')
    assert len(usual["ridge_lags"].params) == 6 and len(other["ridge_lags"].params) == 4
    assert max(map(abs, other["ridge_lags"].params[1:])) < 0.01 < max(map(abs, usual["ridge_lags"].params[1:]))
    assert len(other["gd_window"].history) == 2 < len(usual["gd_window"].history)
    W, y = estimators.windows(close[:, None], 60)
    assert np.isfinite(estimators.predict("ridge_lags", np.array(other["ridge_lags"].params), W)).all()


def test_repeated_joins_keep_all_columns_apart(spark):
    left = spark.createDataFrame([(1, "a", "x")], "k long, v string, k_right string")
    right = spark.createDataFrame([(1, "b", "c")], "k long, v string, v_right string")
    once = safe_left_join(left, right, "k")
    twice = safe_left_join(once, right, "k")
    assert once.columns == ["k", "v", "k_right", "v_right_right", "v_right"]
    assert len(set(twice.columns)) == len(twice.columns) == 7
    assert sorted(twice.first()[1:]) == ["a", "b", "b", "c", "c", "x"]
