"""Forecasts from stored models: only symbols without a matching model are trained.

A stored row holds a symbol's linear model with the scalers that it was fitted on. It matches
as long as the look-back and the symbol's feature list stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.operators import linear, samples
from tickerframe.operators.cleaning import LOOKBACK
from tickerframe.session import written
from tickerframe.streaming.merge import has_table, latest_rows, merge_latest

PENALTY = 1.0
KEY = ["symbol", "lookback", "features"]


def _scalers(rows: DataFrame, lookback: int) -> DataFrame:
    """Per symbol its feature list and its scalers, in the order of the features."""
    parts = F.sort_array(F.collect_list(F.struct("position", "feature", "data_min", "data_max")))
    by_symbol = samples.minmax_fit(rows).groupBy("symbol").agg(parts.alias("scalers"))
    return by_symbol.select("symbol", F.lit(lookback).alias("lookback"), F.col("scalers.feature").alias("features"), "scalers")


def _fit_of(models: DataFrame) -> DataFrame:
    return models.select("symbol", F.inline("scalers"))


def train_models(rows: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """A model with its scalers for every symbol of ``rows`` with enough samples."""
    scalers = _scalers(rows, lookback)
    vectors = samples.scaled_vectors(rows, _fit_of(scalers))
    models = linear.train_linear(vectors, samples.chrono_split(vectors, lookback=lookback), lookback, PENALTY)
    return models.select("symbol", "intercept", "coef").join(scalers, "symbol").withColumn("trained_at", F.current_timestamp())


def store_models(spark: SparkSession, bars: DataFrame, store: str) -> None:
    """Train on ``bars`` and add the models to the store."""
    merge_latest(spark, train_models(samples.model_rows(bars)), store, KEY, ["trained_at"])


def forecast_from_store(
    spark: SparkSession, bars: DataFrame, store: str, lookback: int = LOOKBACK, horizon: int = linear.HORIZON
) -> DataFrame:
    """``horizon`` prices per symbol, from its stored model or, if none matches, from a new one.

    ``model_source`` says which. New models are added to the store, so another run over the same
    bars trains nothing. The first step follows the symbol's latest bar.
    """
    rows = written(samples.model_rows(bars), "nightly-rows")
    wanted = _scalers(rows, lookback).drop("scalers")
    source = F.lit("trained")
    if has_table(spark, store):
        known = latest_rows(spark, store, KEY, ["trained_at"]).join(wanted, KEY, "left_semi")
        reused = written(known.withColumn("model_source", F.lit("reused")), "nightly-reused")
        fresh = train_models(rows.join(reused.select("symbol"), "symbol", "left_anti"), lookback)
        fresh = written(fresh.withColumn("model_source", source), "nightly-trained")
        models = reused.unionByName(fresh)
    else:
        fresh = models = written(train_models(rows, lookback).withColumn("model_source", source), "nightly-trained")
    merge_latest(spark, fresh.drop("model_source"), store, KEY, ["trained_at"])

    newest = Window.partitionBy("symbol").orderBy(F.desc("date"))
    vectors = samples.scaled_vectors(rows, _fit_of(models)).withColumn("back", F.row_number().over(newest))
    seeds = vectors.filter(F.col("back") <= lookback).groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("date", "v"))).getField("v").alias("x"), F.max("date").alias("last_date")
    )
    inputs = seeds.join(models.select("symbol", "intercept", "coef"), "symbol").join(
        linear.close_scaler(_fit_of(models)), "symbol"
    )
    paths = inputs.mapInPandas(linear.recursive_paths(horizon), linear.FORECAST_SCHEMA)
    return paths.join(models.select("symbol", "model_source"), "symbol").select(
        "symbol", "step", "date", "price", "model_source"
    )
